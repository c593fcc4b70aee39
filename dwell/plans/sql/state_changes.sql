-- Readings whose state differs from the device's previous reading.
WITH d AS (
    SELECT id, created_at, modified_at, upper(mac) AS mac, state, battery, uptime_s,
           lag(state) OVER (PARTITION BY upper(mac) ORDER BY created_at, id) AS prev
    FROM detections
),
kept AS (SELECT id, created_at, modified_at, mac, state, battery, uptime_s FROM d WHERE prev IS NULL OR prev <> state)
SELECT * FROM kept
