-- Open time per device and calendar day, each day its own period.
WITH d AS (SELECT id, upper(mac) AS mac, created_at, state, CAST(created_at AS DATE) AS day FROM detections),
opens AS (SELECT id, mac, day, created_at AS opened_at FROM d WHERE state = 1),
closes AS (SELECT mac, day, created_at AS closed_at FROM d WHERE state = 0),
iv AS (
    SELECT o.mac, o.day, CAST(date_diff('second', o.opened_at, c.closed_at) AS BIGINT) AS dur
    FROM opens o ASOF LEFT JOIN closes c ON o.mac = c.mac AND o.day = c.day AND c.closed_at > o.opened_at
)
SELECT mac, day, CAST(sum(dur) AS BIGINT) AS open_seconds, count(dur) AS open_count, max(dur) AS longest_s,
       count(*) FILTER (WHERE dur IS NULL) AS unclosed
FROM iv GROUP BY mac, day HAVING count(dur) > 0
