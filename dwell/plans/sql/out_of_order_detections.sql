-- Readings stored after a reading of the same device with a later event time.
WITH d AS (
    SELECT id, upper(mac) AS mac, created_at,
           max(created_at) OVER (PARTITION BY upper(mac) ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM detections
)
SELECT id, mac, created_at, CAST(date_diff('second', created_at, latest) AS BIGINT) AS behind_s FROM d WHERE created_at < latest
