-- Doors open at once per hour of December, counted at every instant at which one opens.
WITH d AS (
    SELECT created_at, upper(mac) AS mac, state FROM detections
    WHERE created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
),
iv AS (
    SELECT DISTINCT o.mac, o.created_at AS opened_at, c.created_at AS closed_at
    FROM (SELECT * FROM d WHERE state = 1) o
    ASOF JOIN (SELECT * FROM d WHERE state = 0) c ON o.mac = c.mac AND c.created_at > o.created_at
),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2026-12-01', TIMESTAMP '2026-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour),
pieces AS (
    SELECT hour, mac, greatest(opened_at, hour) AS a, least(closed_at, hour + INTERVAL 1 HOUR) AS b
    FROM hours JOIN iv ON opened_at < hour + INTERVAL 1 HOUR AND closed_at > hour
),
covered AS (
    SELECT *, max(b) OVER (PARTITION BY hour, mac ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done
    FROM pieces
),
totals AS (
    SELECT hour, count(DISTINCT mac) AS devices,
           CAST(sum(greatest(0, date_diff('second', greatest(a, coalesce(done, a)), b))) AS BIGINT) AS open_s
    FROM covered GROUP BY hour
),
moments AS (
    SELECT p.hour, p.a, count(DISTINCT q.mac) AS n
    FROM (SELECT DISTINCT hour, a FROM pieces) p JOIN pieces q ON p.hour = q.hour AND q.a <= p.a AND p.a < q.b
    GROUP BY p.hour, p.a
)
SELECT hour, devices, (SELECT max(n) FROM moments m WHERE m.hour = t.hour) AS peak_devices, open_s FROM totals t
