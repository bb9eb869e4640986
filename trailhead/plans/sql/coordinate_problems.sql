-- Per kind and file, points whose lat or lon is null, NaN or infinite.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
pts AS (
  SELECT 'track' AS kind, file, lat, lon FROM tp
  UNION ALL SELECT 'waypoint', file, lat, lon FROM waypoints),
flagged AS (
  SELECT kind, file,
         (lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR isinf(lat) OR isinf(lon)) AS bad
  FROM pts)
SELECT kind, file, count(*) FILTER (WHERE bad) AS n_bad, count(*) AS n_total
FROM flagged GROUP BY kind, file HAVING count(*) FILTER (WHERE bad) > 0
