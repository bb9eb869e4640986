-- Points of files under /TRAIN/<year>/ grouped per year, tracks numbered by file then track.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
g AS (SELECT *, regexp_extract(file, '/TRAIN/([0-9]{4})/', 1) AS grp FROM tp),
k AS (SELECT * FROM g WHERE grp <> ''),
n AS (SELECT grp, file, track_idx, CAST(row_number() OVER (PARTITION BY grp ORDER BY file, track_idx) - 1 AS INT) AS out_track
      FROM (SELECT DISTINCT grp, file, track_idx FROM k))
SELECT k.grp, n.out_track, k.file, k.seq, k.segment_idx, k.time, k.lat, k.lon
FROM k JOIN n ON n.grp = k.grp AND n.file = k.file AND n.track_idx IS NOT DISTINCT FROM k.track_idx
