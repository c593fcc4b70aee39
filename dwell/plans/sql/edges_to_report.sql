-- Device report over the accepted events of all wake cycles, timed from the logged start of each.
WITH RECURSIVE e AS (SELECT DISTINCT mac, wake_id, seq, t_ms, level FROM edges),
nx AS (
    SELECT a.mac, a.wake_id, a.seq, min(b.seq) AS next_seq
    FROM e a LEFT JOIN e b
      ON b.mac = a.mac AND b.wake_id = a.wake_id AND b.seq > a.seq
     AND b.t_ms - a.t_ms >= 400 AND b.level <> a.level
    GROUP BY a.mac, a.wake_id, a.seq
),
seed AS (SELECT mac, wake_id, min(seq) AS seq FROM e GROUP BY mac, wake_id),
chain(mac, wake_id, n, seq) AS (
    SELECT mac, wake_id, 0, seq FROM seed
    UNION ALL
    SELECT c.mac, c.wake_id, c.n + 1, x.next_seq
    FROM chain c JOIN nx x ON x.mac = c.mac AND x.wake_id = c.wake_id AND x.seq = c.seq
    WHERE x.next_seq IS NOT NULL AND c.n < 19
),
acc AS (
    SELECT c.mac, c.wake_id, CAST(c.n AS BIGINT) AS seq, c.seq AS src_seq, e.t_ms, e.level
    FROM chain c JOIN e ON e.mac = c.mac AND e.wake_id = c.wake_id AND e.seq = c.seq
),
gaps AS (
    SELECT mac, wake_id, seq, t_ms, level,
           coalesce(t_ms - lag(t_ms) OVER (PARTITION BY mac, wake_id ORDER BY seq), 0) AS gap_ms
    FROM acc
),
pct AS (
    SELECT sample_id, mac, wake_id, t_ms,
           CAST(trunc(CAST(CAST((adc / 1023.0) * 4.2 AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) AS centivolts
    FROM battery_samples
),
pct2 AS (
    SELECT *, least(greatest(CAST(trunc((centivolts - 300) * 100 / 120) AS INTEGER), 0), 100) AS percent FROM pct
),
battery AS (SELECT mac, wake_id, arg_max(percent, (t_ms, sample_id)) AS percent FROM pct2 GROUP BY mac, wake_id),
d AS (
    SELECT g.wake_id * 8388608 + g.seq AS id, upper(g.mac) AS mac, g.level AS state, b.percent AS battery,
           date_trunc('second', w.started_at)
             + to_seconds(sum(gap_ms // 1000) OVER (PARTITION BY g.mac, g.wake_id ORDER BY g.seq)) AS created_at
    FROM gaps g JOIN wake_log w ON w.mac = g.mac AND w.wake_id = g.wake_id
    JOIN battery b ON b.mac = g.mac AND b.wake_id = g.wake_id
    QUALIFY created_at BETWEEN TIMESTAMP '2026-10-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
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
