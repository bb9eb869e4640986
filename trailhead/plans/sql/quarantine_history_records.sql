-- Every history record with the first reason it is rejected, or null.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY subject, timestampMs, latitudeE7, longitudeE7, accuracy, altitude,
                                                     verticalAccuracy, activity) AS copy_no
           FROM history_raw)
SELECT subject, timestampMs,
       CASE WHEN regexp_full_match(timestampMs, '[0-9]+') THEN epoch_ms(CAST(timestampMs AS BIGINT)) END AS time,
       latitudeE7, longitudeE7,
  CASE WHEN copy_no > 1 THEN 'repeat'
       WHEN timestampMs IS NULL OR NOT regexp_full_match(timestampMs, '[0-9]+') THEN 'bad_time'
       WHEN latitudeE7 = 0 OR longitudeE7 = 0 THEN 'zero_coordinate'
       WHEN abs(latitudeE7) >= 899999000 OR abs(longitudeE7) >= 1799999000 THEN 'out_of_range' END AS reason
FROM r
