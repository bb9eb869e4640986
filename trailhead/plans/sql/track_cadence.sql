-- Per file, the first and the median time step over consecutive timed pairs in seq order.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
st AS (SELECT file, seq, epoch_ms(time) / 1000.0 - epoch_ms(lag(time) OVER (PARTITION BY file ORDER BY seq)) / 1000.0 AS step
       FROM tp)
SELECT file, count(*) AS n_points, arg_min(step, seq) FILTER (WHERE step IS NOT NULL) AS first_step_s,
       median(step) AS median_step_s
FROM st GROUP BY file
