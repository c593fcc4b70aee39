-- One row per group of equal readings: the copy with the smallest id.
SELECT id, created_at, modified_at, mac, state, battery, uptime_s FROM (
    SELECT id, created_at, modified_at, upper(mac) AS mac, state, battery, uptime_s,
           row_number() OVER (PARTITION BY upper(mac), created_at, state, battery, uptime_s ORDER BY id) AS rn
    FROM detections
) WHERE rn = 1
