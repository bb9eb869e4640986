-- Per UTC day, one point per distinct time (least file, seq), numbered by time.
WITH tp AS (SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY file, seq) = 1),
k AS (SELECT * FROM tp WHERE time >= TIMESTAMP '1971-01-01' AND lat IS NOT NULL AND lon IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY time ORDER BY file, seq) = 1)
SELECT CAST(time AS DATE) AS day, row_number() OVER (PARTITION BY CAST(time AS DATE) ORDER BY time) - 1 AS out_seq,
       time, file, seq, lat, lon FROM k
