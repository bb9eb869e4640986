-- Days from 2016 on with history fixes, watch files or dated GPX files, judged by file-name dates.
WITH h AS (SELECT DISTINCT * FROM history_raw WHERE regexp_full_match(timestampMs, '[0-9]+')),
fixes AS (SELECT subject, epoch_ms(CAST(timestampMs AS BIGINT)) AS time, latitudeE7 / 1e7 AS lat,
                 longitudeE7 / 1e7 AS lon, activity FROM h
          WHERE latitudeE7 <> 0 AND longitudeE7 <> 0 AND abs(latitudeE7 / 1e7) < 89.9999
            AND abs(longitudeE7 / 1e7) < 179.9999),
b AS (SELECT path, regexp_extract(path, '[^/]*$') AS base FROM file_listing),
watch AS (SELECT DISTINCT CAST(try_strptime('20' || left(base, 6), '%Y%m%d') AS DATE) AS day FROM b
          WHERE contains(path, '/Running/Polar/') AND regexp_full_match(left(base, 6), '[0-9]{6}')),
gpx AS (SELECT DISTINCT list_filter(list_transform(regexp_extract_all(base, '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
                                                   lambda s: CAST(try_strptime(s, '%Y-%m-%d') AS DATE)),
                                    lambda d: d IS NOT NULL)[1] AS day
        FROM b WHERE NOT contains(path, '/Running/Polar/') AND lower(path) LIKE '%.gpx'
          AND NOT contains(path, 'Plans') AND NOT contains(path, 'WPT_')),
hist AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM fixes),
alld AS (SELECT day FROM watch UNION SELECT day FROM gpx UNION SELECT day FROM hist),
last_day AS (SELECT make_date(CAST(year(max(day)) AS INT), 12, 31) AS d FROM alld WHERE day IS NOT NULL)
SELECT a.day, a.day IN (SELECT day FROM hist) AS has_history, a.day IN (SELECT day FROM watch WHERE day IS NOT NULL) AS has_watch,
       a.day IN (SELECT day FROM gpx WHERE day IS NOT NULL) AS has_gpx
FROM alld a, last_day WHERE a.day >= DATE '2016-01-01' AND a.day <= last_day.d
