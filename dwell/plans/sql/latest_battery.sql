-- Battery of each device's newest reading in the standard week.
SELECT upper(mac) AS mac, arg_max(battery, (created_at, id)) AS battery, max(created_at) AS as_of
FROM detections WHERE created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-08 00:00:00'
GROUP BY upper(mac)
