-- Points, days and hours per 500 m Web Mercator cell, one point per (time, x, y).
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
g AS (SELECT file, time, radians(lon) * 6378137.0 AS x, ln(tan(pi() / 4 + radians(lat) / 2)) * 6378137.0 AS y FROM tp
      WHERE time >= TIMESTAMP '1971-01-01' AND lat IS NOT NULL AND lon IS NOT NULL
        AND NOT contains(file, '/Plans/') AND NOT contains(file, '/E_paths/') AND NOT contains(file, '/ROUT/')),
u AS (SELECT DISTINCT time, x, y FROM g)
SELECT CAST(floor(x / 500) AS BIGINT) AS ix, CAST(floor(y / 500) AS BIGINT) AS iy, count(*) AS n_points,
       count(DISTINCT CAST(time AS DATE)) AS n_days, count(DISTINCT floor(epoch(time) / 3600)) AS n_hours
FROM u GROUP BY 1, 2
