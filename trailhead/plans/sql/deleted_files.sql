-- Manifest files missing from the scan, with their stored point counts.
SELECT m.path, m.mtime, coalesce(c.n, 0) AS n_points
FROM store_manifest m
LEFT JOIN (SELECT file, count(DISTINCT seq) AS n FROM track_points GROUP BY file) c ON c.file = m.path
WHERE m.path NOT IN (SELECT path FROM file_listing)
