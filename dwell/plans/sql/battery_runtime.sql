-- Days one 3000 mAh charge lasts per device, from its mean daily charge.
WITH per_day AS (SELECT upper(mac) AS mac, CAST(created_at AS DATE) AS day, count(*) AS events FROM detections GROUP BY 1, 2),
span AS (SELECT mac, min(day) AS first, max(day) AS last FROM per_day GROUP BY mac),
cal AS (SELECT mac, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
e AS (SELECT c.mac, c.day, coalesce(p.events, 0) AS events FROM cal c LEFT JOIN per_day p USING (mac, day)),
m AS (SELECT mac, (least(events * 7, 86400) * 80000 + (86400 - least(events * 7, 86400)) * 100) / 3600000.0 AS mah FROM e)
SELECT mac, count(*) AS days, avg(mah) AS mean_mah, 3000 / avg(mah) AS runtime_days FROM m GROUP BY mac
