-- Listed files with a .gpx extension in any case, split into folder and base name.
SELECT path, regexp_extract(path, '^(.*)/', 1) AS folder, regexp_extract(path, '[^/]*$') AS base_name,
       mtime, size_bytes
FROM file_listing WHERE lower(path) LIKE '%.gpx'
