-- Every point once per cohort it belongs to.
WITH tp AS (SELECT DISTINCT file, seq FROM track_points)
SELECT 'all' AS cohort, file, seq FROM tp
UNION ALL SELECT 'train', file, seq FROM tp WHERE contains(file, '/TRAIN/') OR contains(file, '/Running/Polar/')
UNION ALL SELECT 'rest', file, seq FROM tp WHERE NOT contains(file, '/Running/Polar/')
