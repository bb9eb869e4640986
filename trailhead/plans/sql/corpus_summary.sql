-- Files and points left after each cumulative cleaning stage.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
timed AS (SELECT * FROM tp WHERE time >= TIMESTAMP '1971-01-01'),
located AS (SELECT * FROM timed WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
            AND NOT isinf(lat) AND NOT isinf(lon)),
gridded AS (SELECT * FROM located WHERE NOT contains(file, '/Plans/') AND NOT contains(file, '/E_paths/')
            AND NOT contains(file, '/ROUT/')),
dedup AS (SELECT * FROM gridded QUALIFY row_number() OVER (PARTITION BY time, lat, lon ORDER BY file, seq) = 1)
SELECT 'raw' AS stage, count(DISTINCT file) AS n_files, count(*) AS n_points FROM tp
UNION ALL SELECT 'timed', count(DISTINCT file), count(*) FROM timed
UNION ALL SELECT 'located', count(DISTINCT file), count(*) FROM located
UNION ALL SELECT 'gridded', count(DISTINCT file), count(*) FROM gridded
UNION ALL SELECT 'deduplicated', count(DISTINCT file), count(*) FROM dedup
