-- Devices without a reading in the three days up to 2026-12-31 23:59:59.
WITH last AS (
    SELECT upper(mac) AS mac, max(created_at) FILTER (WHERE created_at <= TIMESTAMP '2026-12-31 23:59:59') AS last_seen
    FROM detections GROUP BY 1
),
devices AS (
    SELECT coalesce(l.mac, c.mac) AS mac, l.last_seen
    FROM last l FULL OUTER JOIN (SELECT DISTINCT upper(mac) AS mac FROM configs) c ON l.mac = c.mac
)
SELECT mac, last_seen, CAST(date_diff('second', last_seen, TIMESTAMP '2026-12-31 23:59:59') AS BIGINT) AS silent_s
FROM devices WHERE last_seen IS NULL OR last_seen < TIMESTAMP '2026-12-28 23:59:59'
