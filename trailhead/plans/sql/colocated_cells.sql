-- 50 m by 300 s cells holding points of at least two files.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
pts AS (SELECT file, CAST(floor(radians(lon) * 6378137.0 / 50) AS BIGINT) AS ix,
               CAST(floor(ln(tan(pi() / 4 + radians(lat) / 2)) * 6378137.0 / 50) AS BIGINT) AS iy,
               epoch_ms(CAST(floor(epoch_ms(time) / 300000.0) AS BIGINT) * 300000) AS slot
        FROM tp WHERE time >= TIMESTAMP '1971-01-01' AND lat IS NOT NULL AND lon IS NOT NULL),
cf AS (SELECT ix, iy, slot, file, count(*) AS n FROM pts GROUP BY ix, iy, slot, file),
cells AS (SELECT ix, iy, slot, list(file ORDER BY file) AS files, list(n ORDER BY file) AS counts
          FROM cf GROUP BY ix, iy, slot HAVING count(*) >= 2)
SELECT ix, iy, slot, files, counts FROM cells
