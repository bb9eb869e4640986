-- One waypoint per group of equal attributes (nulls equal), the least (file, seq) kept.
SELECT file, seq, name, lat, lon, n_copies FROM (
  SELECT *,
    count(*) OVER g AS n_copies,
    row_number() OVER (g ORDER BY file, seq) AS rn
  FROM waypoints
  WINDOW g AS (PARTITION BY lat, lon, ele, time, magvar, geoidheight, name, cmt, "desc", src, sym,
                            type, ageofdgpsdata, dgpsid))
WHERE rn = 1
