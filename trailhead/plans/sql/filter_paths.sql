-- Track point rows of files outside the excluded planning folders, repeats kept.
SELECT file, seq, track_idx, segment_idx, time, lat, lon, ele FROM track_points
WHERE NOT contains(file, '/Plans/') AND NOT contains(file, '/E_paths/') AND NOT contains(file, '/ROUT/')
