-- Per file, whether timed points ever go back in seq order, and how many sit out of sorted place.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
t AS (SELECT file, seq, time FROM tp WHERE time IS NOT NULL),
o AS (SELECT file, time, lag(time) OVER (PARTITION BY file ORDER BY seq) AS prev,
             row_number() OVER (PARTITION BY file ORDER BY seq) AS i FROM t),
s AS (SELECT file, time AS st, row_number() OVER (PARTITION BY file ORDER BY time) AS i FROM t)
SELECT o.file, count(*) AS n_timed, coalesce(bool_or(o.time < o.prev), false) AS decreasing,
       count(*) FILTER (WHERE o.time <> s.st) AS n_out_of_place
FROM o JOIN s ON s.file = o.file AND s.i = o.i GROUP BY o.file
