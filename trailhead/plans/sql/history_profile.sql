-- Per subject: date quartiles, mean and extremes of valid fixes, and the activity types seen.
WITH h AS (SELECT DISTINCT * FROM history_raw WHERE regexp_full_match(timestampMs, '[0-9]+')),
fixes AS (SELECT subject, epoch_ms(CAST(timestampMs AS BIGINT)) AS time, latitudeE7 / 1e7 AS lat,
                 longitudeE7 / 1e7 AS lon, activity FROM h
          WHERE latitudeE7 <> 0 AND longitudeE7 <> 0 AND abs(latitudeE7 / 1e7) < 89.9999
            AND abs(longitudeE7 / 1e7) < 179.9999),
d AS (SELECT subject, CAST(CAST(time AS DATE) - DATE '1970-01-01' AS DOUBLE) AS dn FROM fixes),
s AS (SELECT subject, count(*) AS n_fixes, min(dn) AS min_day, quantile_cont(dn, 0.25) AS q1_day,
             quantile_cont(dn, 0.5) AS median_day, quantile_cont(dn, 0.75) AS q3_day, avg(dn) AS mean_day,
             max(dn) AS max_day FROM d GROUP BY subject),
t AS (SELECT subject, list_sort(list(DISTINCT a.activity[1].type)) AS activity_types
      FROM (SELECT subject, unnest(activity) AS a FROM fixes)
      WHERE len(a.activity) > 0 AND a.activity[1].type IS NOT NULL GROUP BY subject)
SELECT s.*, coalesce(t.activity_types, []) AS activity_types FROM s LEFT JOIN t USING (subject)
