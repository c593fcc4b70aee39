-- Completed openings of the quarter beyond the device mean plus three standard deviations.
WITH d AS (
    SELECT id, created_at, upper(mac) AS mac, state FROM detections
    WHERE created_at BETWEEN TIMESTAMP '2026-10-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
),
opens AS (SELECT id, mac, created_at AS opened_at FROM d WHERE state = 1),
closes AS (SELECT mac, created_at AS closed_at FROM d WHERE state = 0),
iv AS (
    SELECT o.id, o.mac, o.opened_at, c.closed_at,
           CAST(date_diff('second', o.opened_at, c.closed_at) AS BIGINT) AS duration_s
    FROM opens o ASOF JOIN closes c ON o.mac = c.mac AND c.closed_at > o.opened_at
),
s AS (SELECT mac, avg(duration_s) AS m, stddev_pop(duration_s) AS sd FROM iv GROUP BY mac HAVING count(*) >= 10)
SELECT iv.id, iv.mac, iv.opened_at, iv.duration_s, (iv.duration_s - s.m) / s.sd AS z
FROM iv JOIN s USING (mac) WHERE iv.duration_s > s.m + 3 * s.sd
