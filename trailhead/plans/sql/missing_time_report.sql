-- Per file, points with a null time or one before 1971.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1)
SELECT file, count(*) FILTER (WHERE NOT coalesce(time >= TIMESTAMP '1971-01-01', false)) AS n_missing,
       count(*) AS n_total,
       min(seq) FILTER (WHERE NOT coalesce(time >= TIMESTAMP '1971-01-01', false)) AS first_seq
FROM tp GROUP BY file
HAVING count(*) FILTER (WHERE NOT coalesce(time >= TIMESTAMP '1971-01-01', false)) > 0
