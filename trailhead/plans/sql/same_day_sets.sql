-- UTC days with timed points from two or more files, with the sorted file set.
WITH d AS (SELECT DISTINCT CAST(time AS DATE) AS day, file FROM track_points WHERE time >= TIMESTAMP '1971-01-01')
SELECT day, list_sort(list(file)) AS files, CAST(count(*) AS INT) AS n_files
FROM d GROUP BY day HAVING count(*) >= 2
