-- Files with timed points inside the inclusive box 37.9..38.1 N, 23.6..23.9 E.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1)
SELECT file, count(*) AS n_points, min(time) AS first_time, max(time) AS last_time FROM tp
WHERE time >= TIMESTAMP '1971-01-01' AND lat BETWEEN 37.9 AND 38.1 AND lon BETWEEN 23.6 AND 23.9
GROUP BY file
