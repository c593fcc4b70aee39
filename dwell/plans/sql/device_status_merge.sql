-- Each device's newest reading over the whole table.
SELECT upper(mac) AS mac, arg_max(state, (created_at, id)) AS state, arg_max(battery, (created_at, id)) AS battery,
       arg_max(uptime_s, (created_at, id)) AS uptime_s, max(created_at) AS last_seen, arg_max(id, (created_at, id)) AS last_id
FROM detections GROUP BY 1
