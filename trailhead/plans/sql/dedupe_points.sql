-- One track point per (time, Mercator x, y) across files, the least (file, seq) kept.
WITH g AS (SELECT file, seq, time, radians(lon) * 6378137.0 AS x, ln(tan(pi() / 4 + radians(lat) / 2)) * 6378137.0 AS y FROM track_points
           WHERE time >= TIMESTAMP '1971-01-01' AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT file, seq, time, x, y, n_copies FROM (
  SELECT *, count(*) OVER w AS n_copies, row_number() OVER (w ORDER BY file, seq) AS rn
  FROM g WINDOW w AS (PARTITION BY time, x, y))
WHERE rn = 1
