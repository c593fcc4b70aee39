-- Readings stored more than once.
SELECT min(id) AS first_id, upper(mac) AS mac, created_at, state, battery, uptime_s, count(*) AS copies
FROM detections GROUP BY upper(mac), created_at, state, battery, uptime_s HAVING count(*) > 1
