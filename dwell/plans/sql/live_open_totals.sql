-- Open-time totals per device over the pairing with no end bound.
WITH d AS (SELECT id, upper(mac) AS mac, created_at, state FROM detections),
opens AS (SELECT id, mac, created_at AS opened_at FROM d WHERE state = 1),
closes AS (SELECT mac, created_at AS closed_at FROM d WHERE state = 0),
iv AS (
    SELECT o.mac, c.closed_at, CAST(date_diff('second', o.opened_at, c.closed_at) AS BIGINT) AS dur
    FROM opens o ASOF JOIN closes c ON o.mac = c.mac AND c.closed_at > o.opened_at
)
SELECT mac, CAST(sum(dur) AS BIGINT) AS open_seconds, count(*) AS open_count, max(dur) AS longest_s, max(closed_at) AS last_closed_at
FROM iv GROUP BY mac
