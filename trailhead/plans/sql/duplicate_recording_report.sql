-- File pairs sharing identical points or 50 m by 300 s cells, classed as exact, near or partial copies.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
timed AS (SELECT * FROM tp WHERE time >= TIMESTAMP '1971-01-01'),
totals AS (SELECT file, count(*) AS n FROM timed GROUP BY file),
g AS (SELECT file, seq, time, radians(lon) * 6378137.0 AS x, ln(tan(pi() / 4 + radians(lat) / 2)) * 6378137.0 AS y
      FROM timed WHERE lat IS NOT NULL AND lon IS NOT NULL),
same AS (SELECT a.file AS file_a, b.file AS file_b, count(DISTINCT a.seq) AS n_same
         FROM g a JOIN g b ON a.time = b.time AND a.x = b.x AND a.y = b.y AND a.file < b.file GROUP BY ALL),
cells AS (SELECT DISTINCT file, CAST(floor(x / 50) AS BIGINT) AS ix, CAST(floor(y / 50) AS BIGINT) AS iy,
                 floor(epoch(time) / 300) AS slot FROM g),
shared AS (SELECT a.file AS file_a, b.file AS file_b, count(*) AS n_cells
           FROM cells a JOIN cells b ON a.ix = b.ix AND a.iy = b.iy AND a.slot = b.slot AND a.file < b.file GROUP BY ALL),
p AS (SELECT coalesce(s.file_a, c.file_a) AS file_a, coalesce(s.file_b, c.file_b) AS file_b,
             coalesce(s.n_same, 0) AS n_same, coalesce(c.n_cells, 0) AS n_cells
      FROM same s FULL JOIN shared c ON s.file_a = c.file_a AND s.file_b = c.file_b),
r AS (SELECT p.*, p.n_same / ta.n AS cover_a, p.n_same / tb.n AS cover_b
      FROM p JOIN totals ta ON ta.file = p.file_a JOIN totals tb ON tb.file = p.file_b)
SELECT file_a, file_b, n_same, n_cells, cover_a, cover_b,
       CASE WHEN cover_a >= 0.95 OR cover_b >= 0.95 THEN 'exact' WHEN n_cells >= 10 THEN 'near' ELSE 'partial' END AS kind
FROM r WHERE n_same > 0 OR n_cells > 0
