-- Valid location fixes in degrees with their UTC day.
WITH h AS (SELECT DISTINCT * FROM history_raw),
f AS (
  SELECT subject, epoch_ms(CAST(timestampMs AS BIGINT)) AS time,
         latitudeE7 / 1e7 AS lat, longitudeE7 / 1e7 AS lon,
         accuracy, altitude, verticalAccuracy AS vertical_accuracy
  FROM h WHERE regexp_full_match(timestampMs, '[0-9]+'))
SELECT subject, time, CAST(time AS DATE) AS day, lat, lon, accuracy, altitude, vertical_accuracy
FROM f WHERE lat <> 0 AND lon <> 0 AND abs(lat) < 89.9999 AND abs(lon) < 179.9999
