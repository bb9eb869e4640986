-- Per day: point count and a padded box over history fixes and track points.
WITH h AS (SELECT DISTINCT * FROM history_raw WHERE regexp_full_match(timestampMs, '[0-9]+')),
fixes AS (SELECT subject, epoch_ms(CAST(timestampMs AS BIGINT)) AS time, latitudeE7 / 1e7 AS lat,
                 longitudeE7 / 1e7 AS lon, activity FROM h
          WHERE latitudeE7 <> 0 AND longitudeE7 <> 0 AND abs(latitudeE7 / 1e7) < 89.9999
            AND abs(longitudeE7 / 1e7) < 179.9999), tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
p AS (SELECT CAST(time AS DATE) AS day, lat, lon FROM fixes
      UNION ALL
      SELECT CAST(time AS DATE), lat, lon FROM tp
      WHERE time >= TIMESTAMP '1971-01-01' AND abs(lat) < 89.999 AND abs(lon) < 179.999
        AND NOT contains(file, 'Plans') AND NOT contains(file, 'WPT_')),
e AS (SELECT day, count(*) AS n, min(lat) AS s, max(lat) AS n_, min(lon) AS w, max(lon) AS e_ FROM p GROUP BY day)
SELECT day, n AS n_points, s - least(0.2 * (n_ - s) + 0.005, 0.7) AS south, n_ + least(0.2 * (n_ - s) + 0.005, 0.7) AS north,
       w - least(0.2 * (e_ - w) + 0.005, 0.7) AS west, e_ + least(0.2 * (e_ - w) + 0.005, 0.7) AS east
FROM e
