-- Timed track points, one per (file, seq); times before 1971 count as missing.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1)
SELECT file, seq, track_idx, segment_idx, time, lat, lon, ele
FROM tp WHERE time >= TIMESTAMP '1971-01-01'
