-- State of each device's newest reading in the standard week, with its label.
WITH l AS (
    SELECT upper(mac) AS mac, arg_max(state, (created_at, id)) AS state, max(created_at) AS as_of
    FROM detections WHERE created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-08 00:00:00'
    GROUP BY upper(mac)
)
SELECT mac, state, CASE state WHEN 1 THEN 'Abierto' WHEN 0 THEN 'Cerrado' ELSE 'Desconocido' END AS label, as_of FROM l
