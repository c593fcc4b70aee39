-- Every opening with a later closing of the same device, no end bound.
WITH d AS (SELECT id, upper(mac) AS mac, created_at, state FROM detections),
opens AS (SELECT id, mac, created_at AS opened_at FROM d WHERE state = 1),
closes AS (SELECT mac, created_at AS closed_at FROM d WHERE state = 0)
SELECT o.id, o.mac, o.opened_at, c.closed_at, CAST(date_diff('second', o.opened_at, c.closed_at) AS BIGINT) AS duration_s
FROM opens o ASOF JOIN closes c ON o.mac = c.mac AND c.closed_at > o.opened_at
