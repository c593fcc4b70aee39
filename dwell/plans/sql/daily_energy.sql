-- Charge per device and day (80 mA active for 7 s a reading, 0.1 mA standby), silent days included.
WITH per_day AS (SELECT upper(mac) AS mac, CAST(created_at AS DATE) AS day, count(*) AS events FROM detections GROUP BY 1, 2),
span AS (SELECT mac, min(day) AS first, max(day) AS last FROM per_day GROUP BY mac),
cal AS (SELECT mac, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
e AS (SELECT c.mac, c.day, coalesce(p.events, 0) AS events FROM cal c LEFT JOIN per_day p USING (mac, day)),
a AS (SELECT mac, day, events, CAST(least(events * 7, 86400) AS BIGINT) AS active_s FROM e)
SELECT mac, day, events, active_s, (active_s * 80000 + (86400 - active_s) * 100) / 3600000.0 AS mah FROM a
