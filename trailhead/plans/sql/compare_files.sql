-- Per file and overall: point and waypoint counts, content flags, extent and time span.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
p AS (SELECT file, 1 AS trk, 0 AS wpt, lat, lon, time FROM tp
      UNION ALL SELECT file, 0, 1, lat, lon, time FROM waypoints),
a AS (SELECT file, sum(trk) AS n_track, sum(wpt) AS n_wpt,
             count(*) FILTER (WHERE time >= TIMESTAMP '1971-01-01') = 0 AS no_times,
             min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
             min(time) FILTER (WHERE time >= TIMESTAMP '1971-01-01') AS first_time,
             max(time) FILTER (WHERE time >= TIMESTAMP '1971-01-01') AS last_time
      FROM p GROUP BY GROUPING SETS ((file), ()))
SELECT file, CAST(n_track AS BIGINT) AS n_track, CAST(n_wpt AS BIGINT) AS n_wpt, n_track > 0 AS has_tracks,
       n_wpt > 0 AS has_waypoints, no_times, min_lat, max_lat, min_lon, max_lon, first_time, last_time
FROM a
