-- Lines of raw documents whose lat and lon attributes lie in the inclusive box 37.9..38.1 N, 23.6..23.9 E.
WITH l AS (SELECT path, generate_subscripts(parts, 1) AS line, unnest(parts) AS raw
           FROM (SELECT path, string_split(content, chr(10)) AS parts FROM gpx_documents)),
t AS (SELECT path, line, regexp_replace(raw, '\r$', '') AS text FROM l),
v AS (SELECT path, CAST(line AS BIGINT) AS line, text,
             TRY_CAST(regexp_extract(text, '\blat="([-+]?[0-9]*\.?[0-9]+)"', 1) AS DOUBLE) AS lat,
             TRY_CAST(regexp_extract(text, '\blon="([-+]?[0-9]*\.?[0-9]+)"', 1) AS DOUBLE) AS lon
      FROM t)
SELECT path, line, text, lat, lon FROM v WHERE lat BETWEEN 37.9 AND 38.1 AND lon BETWEEN 23.6 AND 23.9
