-- Listed files that are new or whose mtime differs from the store manifest.
SELECT l.path, l.mtime, CASE WHEN m.path IS NULL THEN 'new' ELSE 'changed' END AS status
FROM file_listing l LEFT JOIN store_manifest m ON l.path = m.path
WHERE m.path IS NULL OR m.mtime <> l.mtime
