-- Devices whose newest reading in the standard week is an opening.
WITH l AS (
    SELECT upper(mac) AS mac, arg_max(state, (created_at, id)) AS state, arg_max(battery, (created_at, id)) AS battery,
           max(created_at) AS opened_at
    FROM detections WHERE created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-08 00:00:00'
    GROUP BY upper(mac)
)
SELECT mac, opened_at, CAST(date_diff('second', opened_at, TIMESTAMP '2026-12-08 00:00:00') AS BIGINT) AS open_for_s, battery
FROM l WHERE state = 1
