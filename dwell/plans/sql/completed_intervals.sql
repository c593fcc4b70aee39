-- Openings that closed within the standard week.
WITH d AS (
    SELECT id, created_at, upper(mac) AS mac, state FROM detections
    WHERE created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-08 00:00:00'
),
opens AS (SELECT id, mac, created_at AS opened_at FROM d WHERE state = 1),
closes AS (SELECT mac, created_at AS closed_at FROM d WHERE state = 0),
iv AS (
    SELECT o.id, o.mac, o.opened_at, c.closed_at,
           CAST(date_diff('second', o.opened_at, c.closed_at) AS BIGINT) AS duration_s
    FROM opens o ASOF JOIN closes c ON o.mac = c.mac AND c.closed_at > o.opened_at
)
SELECT * FROM iv
