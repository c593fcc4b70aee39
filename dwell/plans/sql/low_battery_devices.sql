-- Devices whose latest battery in the standard week is below 50.
WITH l AS (
    SELECT upper(mac) AS mac, arg_max(battery, (created_at, id)) AS battery, max(created_at) AS as_of
    FROM detections WHERE created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-08 00:00:00'
    GROUP BY upper(mac)
)
SELECT mac, battery, CASE WHEN battery < 20 THEN 'danger' ELSE 'warning' END AS band, as_of FROM l WHERE battery < 50
