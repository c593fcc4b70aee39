-- Openings compared one by one with their door's openings on the 28 days before.
WITH o AS (SELECT DISTINCT upper(mac) AS mac, created_at AS opened_at, CAST(created_at AS DATE) AS day FROM detections WHERE state = 1),
p AS (
    SELECT a.mac, a.opened_at, count(DISTINCT b.day) AS active_days,
           count(*) FILTER (WHERE (hour(b.opened_at) - hour(a.opened_at) + 25) % 24 <= 2) AS near
    FROM o a JOIN o b ON a.mac = b.mac AND b.day < a.day AND b.day >= a.day - 28
    GROUP BY a.mac, a.opened_at
)
SELECT mac, opened_at, CAST(active_days AS INTEGER) AS active_days FROM p WHERE active_days >= 14 AND near = 0
