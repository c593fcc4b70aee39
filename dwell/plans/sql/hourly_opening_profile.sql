-- Openings per device and hour of day, with the device's share.
WITH h AS (
    SELECT upper(mac) AS mac, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS openings
    FROM detections WHERE state = 1 GROUP BY 1, 2
)
SELECT mac, hour, openings, openings / sum(openings) OVER (PARTITION BY mac) AS share FROM h
