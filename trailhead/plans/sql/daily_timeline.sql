-- Every history fix, watch point and dated GPX point from 2016 on, with a per-day activity id.
WITH h AS (SELECT DISTINCT * FROM history_raw WHERE regexp_full_match(timestampMs, '[0-9]+')),
f AS (SELECT *, epoch_ms(CAST(timestampMs AS BIGINT)) AS time, latitudeE7 / 1e7 AS lat, longitudeE7 / 1e7 AS lon FROM h),
fixes AS (SELECT row_number() OVER () AS fix_id, *, CAST(time AS DATE) AS day FROM f
          WHERE lat <> 0 AND lon <> 0 AND abs(lat) < 89.9999 AND abs(lon) < 179.9999),
obs AS (SELECT subject, epoch_ms(CAST(a.timestampMs AS BIGINT)) AS obs_time, a.activity[1].type AS label
        FROM (SELECT subject, unnest(activity) AS a FROM fixes)
        WHERE regexp_full_match(a.timestampMs, '[0-9]+') AND len(a.activity) > 0),
near AS (SELECT f.fix_id, abs(epoch_ms(o.obs_time) - epoch_ms(f.time)) / 1000.0 AS gap, o.label
         FROM fixes f JOIN obs o ON o.subject = f.subject AND CAST(o.obs_time AS DATE) = f.day
         QUALIFY row_number() OVER (PARTITION BY f.fix_id ORDER BY gap, o.obs_time, o.label) = 1),
hist AS (SELECT f.day, 'history' AS source, f.subject AS file, f.time, f.lat, f.lon,
                CASE WHEN n.gap <= 180 THEN n.label ELSE 'UNKNOWN' END AS main_activity
         FROM fixes f LEFT JOIN near n ON n.fix_id = f.fix_id),
tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
pts AS (SELECT *, regexp_extract(file, '[^/]*$') AS base FROM tp
        WHERE time >= TIMESTAMP '1971-01-01' AND abs(lat) < 89.999 AND abs(lon) < 179.999
          AND NOT contains(file, 'Plans') AND NOT contains(file, 'WPT_')),
trk AS (SELECT CASE WHEN contains(file, '/Running/Polar/') THEN
                 CASE WHEN regexp_full_match(left(base, 6), '[0-9]{6}')
                      THEN CAST(try_strptime('20' || left(base, 6), '%Y%m%d') AS DATE) END
               ELSE list_filter(list_transform(regexp_extract_all(base, '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
                                               lambda s: CAST(try_strptime(s, '%Y-%m-%d') AS DATE)),
                                lambda d: d IS NOT NULL)[1] END AS day,
               CASE WHEN contains(file, '/Running/Polar/') THEN 'watch' ELSE 'gpx' END AS source,
               file, time, lat, lon, CAST(NULL AS VARCHAR) AS main_activity
        FROM pts),
u AS (SELECT * FROM hist UNION ALL SELECT * FROM trk WHERE day IS NOT NULL)
SELECT day, source, file, CAST(dense_rank() OVER (PARTITION BY day, source ORDER BY file) AS INT) AS act_id,
       time, lat, lon, main_activity
FROM u WHERE day >= DATE '2016-01-01'
