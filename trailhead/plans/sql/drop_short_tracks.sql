-- Points of files holding at least two distinct seq values.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1)
SELECT file, seq, time, lat, lon, ele FROM tp
WHERE file IN (SELECT file FROM tp GROUP BY file HAVING count(*) >= 2)
