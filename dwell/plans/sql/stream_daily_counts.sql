-- Readings, openings, closings and unknown states per device and calendar day.
SELECT upper(mac) AS mac, CAST(created_at AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE state = 1) AS opens, count(*) FILTER (WHERE state = 0) AS closes,
       count(*) FILTER (WHERE state NOT IN (0, 1)) AS unknown
FROM detections GROUP BY 1, 2
