-- Per file set and file, the duplicated points and the share of the file they cover.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
timed AS (SELECT * FROM tp WHERE time >= TIMESTAMP '1971-01-01'),
d AS (SELECT DISTINCT CAST(time AS DATE) AS day, file FROM timed),
s AS (SELECT day, list_sort(list(file)) AS files FROM d GROUP BY day HAVING count(*) >= 2),
ids AS (SELECT files, row_number() OVER (ORDER BY array_to_string(files, ' ')) AS set_id
        FROM (SELECT DISTINCT files FROM s)),
m AS (SELECT set_id, files, unnest(files) AS file FROM ids),
c AS (SELECT m.set_id, m.files, t.file, t.seq, t.time, radians(t.lon) * 6378137.0 AS x,
               ln(tan(pi() / 4 + radians(t.lat) / 2)) * 6378137.0 AS y
        FROM m JOIN timed t ON t.file = m.file WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL),
flags AS (SELECT set_id, files, file, seq, time, count(*) OVER (PARTITION BY set_id, time, x, y) > 1 AS dup FROM c),
totals AS (SELECT file, count(*) AS n_total FROM timed GROUP BY file),
cov AS (SELECT f.set_id, f.files, f.file, count(*) FILTER (WHERE dup) AS n_dup,
               min(time) FILTER (WHERE dup) AS first_dup, max(time) FILTER (WHERE dup) AS last_dup,
               t.n_total, count(*) FILTER (WHERE dup) / t.n_total AS cover
        FROM flags f JOIN totals t ON t.file = f.file
        GROUP BY f.set_id, f.files, f.file, t.n_total HAVING count(*) FILTER (WHERE dup) > 0)
SELECT set_id, files, file, n_dup, first_dup, last_dup, n_total, cover FROM cov
