-- Watch files rebuilt from their first time and median cadence when unsorted, with status per file.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
w AS (SELECT file, seq, time, row_number() OVER (PARTITION BY file ORDER BY seq) - 1 AS i,
             (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY file ORDER BY seq))) / 1e6 AS step
      FROM tp WHERE contains(file, '/Running/Polar/')),
t AS (SELECT file, time < lag(time) OVER (PARTITION BY file ORDER BY seq) AS back FROM w WHERE time IS NOT NULL),
f AS (SELECT w.file, arg_min(step, seq) FILTER (WHERE step IS NOT NULL) AS first_step,
             median(step) AS med, max(time) FILTER (WHERE i = 0) AS t0, count(*) FILTER (WHERE i = 0 AND time IS NOT NULL) > 0 AS t0_ok
      FROM w GROUP BY w.file),
d AS (SELECT file, coalesce(bool_or(back), false) AS decreasing FROM t GROUP BY file),
s AS (SELECT f.*, coalesce(d.decreasing, false) AS decreasing,
             CASE WHEN NOT coalesce(d.decreasing, false) THEN 'ok'
                  WHEN f.first_step = f.med AND f.t0_ok THEN 'repaired' ELSE 'skipped' END AS status
      FROM f LEFT JOIN d USING (file)),
r AS (SELECT w.file, w.seq, w.time,
             CASE WHEN s.status = 'repaired' THEN s.t0 + to_microseconds(CAST(round(w.i * s.med * 1e6) AS BIGINT))
                  ELSE w.time END AS new_time, s.status
      FROM w JOIN s USING (file))
SELECT file, seq, time, new_time, status, new_time IS DISTINCT FROM time AS changed FROM r
