-- Track points and waypoints as one table with a kind column and ISO UTC times.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1)
SELECT 'track' AS kind, file, seq, lat, lon, ele, strftime(time, '%Y-%m-%dT%H:%M:%SZ') AS time, CAST(NULL AS VARCHAR) AS name FROM tp
UNION ALL
SELECT 'waypoint', file, seq, lat, lon, ele, strftime(time, '%Y-%m-%dT%H:%M:%SZ'), name FROM waypoints
