-- Per-device report for 2026-12-01 00:00:00 .. 2026-12-08 00:00:00 (inclusive); each opening paired with the nearest later closing by an as-of join.
WITH d AS (
    SELECT id, created_at, upper(mac) AS mac, state, battery
    FROM detections
    WHERE created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-08 00:00:00'
),
opens AS (SELECT id, mac, created_at AS opened_at FROM d WHERE state = 1),
closes AS (SELECT mac, created_at AS closed_at FROM d WHERE state = 0),
iv AS (
    SELECT o.mac, o.opened_at, CAST(date_diff('second', o.opened_at, c.closed_at) AS BIGINT) AS dur
    FROM opens o ASOF JOIN closes c ON o.mac = c.mac AND c.closed_at > o.opened_at
),
stats AS (
    SELECT mac, CAST(sum(dur) AS BIGINT) AS open_seconds, count(*) AS open_count,
           CAST(sum(dur) AS BIGINT) // count(*) AS avg_s,
           min(opened_at) AS first_at, max(opened_at) AS last_at,
           arg_min(dur, (-dur, opened_at)) AS longest_s, arg_min(opened_at, (-dur, opened_at)) AS longest_at
    FROM iv GROUP BY mac
),
latest AS (
    SELECT mac, arg_max(battery, (created_at, id)) AS battery, arg_max(state, (created_at, id)) AS state
    FROM d GROUP BY mac
)
SELECT s.mac, s.open_seconds, printf('%02d:%02d:%02d', least(s.open_seconds, 3020399) // 3600, least(s.open_seconds, 3020399) % 3600 // 60, least(s.open_seconds, 3020399) % 60) AS open_hms, printf('%02d:%02d:%02d', least(s.avg_s, 3020399) // 3600, least(s.avg_s, 3020399) % 3600 // 60, least(s.avg_s, 3020399) % 60) AS avg_open_hms,
       s.open_count, l.battery AS latest_battery,
       CASE l.state WHEN 1 THEN 'Abierto' WHEN 0 THEN 'Cerrado' ELSE 'Desconocido' END AS latest_state,
       printf('%02d:%02d:%02d', least(s.longest_s, 3020399) // 3600, least(s.longest_s, 3020399) % 3600 // 60, least(s.longest_s, 3020399) % 60) AS longest_open_hms, strftime(s.longest_at, '%Y-%m-%d %H:%M:%S') AS longest_opened_at,
       strftime(s.first_at, '%Y-%m-%d %H:%M:%S') AS first_opened_at, strftime(s.last_at, '%Y-%m-%d %H:%M:%S') AS last_opened_at
FROM stats s JOIN latest l USING (mac)
ORDER BY s.mac
