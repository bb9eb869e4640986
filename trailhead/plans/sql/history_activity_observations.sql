-- One row per activity observation with a readable time and at least one candidate.
WITH h AS (SELECT DISTINCT * FROM history_raw),
o AS (SELECT subject, unnest(activity) AS a FROM h)
SELECT subject, epoch_ms(CAST(a.timestampMs AS BIGINT)) AS obs_time,
       a.activity[1].type AS activity, a.activity[1].confidence AS confidence
FROM o WHERE regexp_full_match(a.timestampMs, '[0-9]+') AND len(a.activity) > 0
