-- Each GPX document folded to one line, with UTF-8 sizes before and after.
WITH d AS (SELECT path, content, replace(content, chr(13) || chr(10), chr(10)) AS c1 FROM gpx_documents
           WHERE lower(path) LIKE '%.gpx'),
s AS (SELECT *, regexp_replace(c1, '(^|\n)[ \t]+', '\1', 'g') AS c2 FROM d),
f AS (SELECT *, replace(regexp_replace(regexp_replace(c2, '>\n', '>', 'g'), '\n<', '<', 'g'), chr(10), ' ') AS folded FROM s)
SELECT path, regexp_replace(path, '(\.[^./]*)$', '_folded\1') AS target, CAST(octet_length(encode(content)) AS BIGINT) AS bytes_before,
       CAST(octet_length(encode(folded)) AS BIGINT) AS bytes_after, folded AS content
FROM f
