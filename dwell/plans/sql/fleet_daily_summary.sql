-- Fleet health per calendar day.
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT upper(mac)) AS devices, count(*) AS readings,
       count(*) FILTER (WHERE state = 1) AS opens, count(*) FILTER (WHERE state NOT IN (0, 1)) AS unknown,
       count(DISTINCT upper(mac)) FILTER (WHERE battery < 20) AS low_battery
FROM detections GROUP BY 1
