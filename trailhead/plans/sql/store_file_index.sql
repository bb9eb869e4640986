-- One row per stored file: counts, time span, extent and catalogue state.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
f AS (SELECT file, count(*) AS n_points, count(*) FILTER (WHERE time >= TIMESTAMP '1971-01-01') AS n_timed,
             min(time) FILTER (WHERE time >= TIMESTAMP '1971-01-01') AS first_time,
             max(time) FILTER (WHERE time >= TIMESTAMP '1971-01-01') AS last_time,
             min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
      FROM tp GROUP BY file)
SELECT f.*, m.mtime AS manifest_mtime,
  CASE WHEN m.path IS NULL THEN NULL WHEN l.path IS NULL THEN 'deleted'
       WHEN l.mtime <> m.mtime THEN 'changed' ELSE 'unchanged' END AS state
FROM f LEFT JOIN store_manifest m ON m.path = f.file LEFT JOIN file_listing l ON l.path = f.file
