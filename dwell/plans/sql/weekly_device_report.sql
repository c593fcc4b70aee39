-- Open time per device and Monday-start week, each week its own period.
WITH d AS (SELECT id, upper(mac) AS mac, created_at, state, CAST(date_trunc('week', created_at) AS DATE) AS week_start FROM detections),
opens AS (SELECT id, mac, week_start, created_at AS opened_at FROM d WHERE state = 1),
closes AS (SELECT mac, week_start, created_at AS closed_at FROM d WHERE state = 0),
iv AS (
    SELECT o.mac, o.week_start, CAST(date_diff('second', o.opened_at, c.closed_at) AS BIGINT) AS dur
    FROM opens o ASOF JOIN closes c ON o.mac = c.mac AND o.week_start = c.week_start AND c.closed_at > o.opened_at
)
SELECT mac, week_start, CAST(sum(dur) AS BIGINT) AS open_seconds, count(*) AS open_count,
       CAST(sum(dur) AS BIGINT) // count(*) AS avg_open_s, max(dur) AS longest_s
FROM iv GROUP BY mac, week_start
