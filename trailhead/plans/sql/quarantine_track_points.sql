-- Every stored row with the first reason it is unfit for the clean store, or null.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY file, seq, track_idx, segment_idx, time, lat, lon, ele) AS copy_no
           FROM track_points),
n AS (SELECT file, count(DISTINCT seq) AS n_seq FROM track_points GROUP BY file)
SELECT r.file, r.seq, r.time, r.lat, r.lon,
  CASE WHEN copy_no > 1 THEN 'repeat'
       WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR isinf(lat) OR isinf(lon) THEN 'no_position'
       WHEN time IS NULL THEN 'no_time'
       WHEN time < TIMESTAMP '1971-01-01' THEN 'fake_time'
       WHEN n.n_seq < 2 THEN 'short_file' END AS reason
FROM r JOIN n ON n.file = r.file
