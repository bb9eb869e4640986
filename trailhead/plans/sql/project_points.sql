-- Web Mercator position and 50 m grid cell of every located point.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
g AS (SELECT file, seq, radians(lon) * 6378137.0 AS x, ln(tan(pi() / 4 + radians(lat) / 2)) * 6378137.0 AS y FROM tp WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT *, CAST(floor(x / 50) AS BIGINT) AS ix, CAST(floor(y / 50) AS BIGINT) AS iy FROM g)
SELECT file, seq, x, y, ix, iy, ix * 50.0 + 25.0 AS cx, iy * 50.0 + 25.0 AS cy FROM c
