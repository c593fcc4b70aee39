-- Per device and day: readings whose wake lasted over 12 s, and their time beyond the nominal 7 s.
SELECT upper(mac) AS mac, CAST(created_at AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE uptime_s > 12) AS slow,
       count(*) FILTER (WHERE uptime_s > 12) / count(*) AS slow_share,
       max(uptime_s) AS longest_s,
       CAST(sum(CASE WHEN uptime_s > 12 THEN uptime_s - 7 ELSE 0 END) AS BIGINT) AS extra_active_s
FROM detections GROUP BY 1, 2 HAVING count(*) FILTER (WHERE uptime_s > 12) > 0
