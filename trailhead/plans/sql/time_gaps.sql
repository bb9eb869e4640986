-- Per file, gaps above ten minutes between timed points in time order.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
g AS (SELECT file, seq, time, (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY file ORDER BY time, seq))) / 1e6 AS gap_s
      FROM tp WHERE time >= TIMESTAMP '1971-01-01')
SELECT file, count(*) AS n_gaps, max(gap_s) AS max_gap_s, arg_min(time, (-gap_s, time, seq)) AS max_time
FROM g WHERE gap_s > 600 GROUP BY file
