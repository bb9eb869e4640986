-- Labelled fixes per subject, UTC day and main activity.
WITH h AS (SELECT DISTINCT * FROM history_raw WHERE regexp_full_match(timestampMs, '[0-9]+')),
f AS (SELECT *, epoch_ms(CAST(timestampMs AS BIGINT)) AS time, latitudeE7 / 1e7 AS lat, longitudeE7 / 1e7 AS lon
      FROM h),
fixes AS (SELECT row_number() OVER () AS fix_id, *, CAST(time AS DATE) AS day FROM f
          WHERE lat <> 0 AND lon <> 0 AND abs(lat) < 89.9999 AND abs(lon) < 179.9999),
obs AS (SELECT subject, epoch_ms(CAST(a.timestampMs AS BIGINT)) AS obs_time, a.activity[1].type AS label
        FROM (SELECT subject, unnest(activity) AS a FROM fixes)
        WHERE regexp_full_match(a.timestampMs, '[0-9]+') AND len(a.activity) > 0),
near AS (SELECT f.fix_id, abs(epoch_ms(o.obs_time) - epoch_ms(f.time)) / 1000.0 AS gap, o.label
         FROM fixes f JOIN obs o ON o.subject = f.subject AND CAST(o.obs_time AS DATE) = f.day
         QUALIFY row_number() OVER (PARTITION BY f.fix_id ORDER BY gap, o.obs_time, o.label) = 1),
labelled AS (SELECT f.*, n.gap AS gap_s,
                    CASE WHEN n.gap <= 180 THEN n.label ELSE 'UNKNOWN' END AS main_activity
             FROM fixes f LEFT JOIN near n ON n.fix_id = f.fix_id)
SELECT subject, day, main_activity, count(*) AS n_fixes FROM labelled GROUP BY ALL
