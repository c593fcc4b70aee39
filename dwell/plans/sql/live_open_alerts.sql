-- Openings still open after half an hour, as far as the newest reading of any device shows.
WITH d AS (SELECT DISTINCT upper(mac) AS mac, created_at, state FROM detections WHERE state IN (0, 1)),
o AS (
    SELECT o.mac, o.created_at AS opened_at, c.created_at AS closed_at
    FROM (SELECT * FROM d WHERE state = 1) o
    ASOF LEFT JOIN (SELECT * FROM d WHERE state = 0) c ON o.mac = c.mac AND c.created_at > o.created_at
),
openings AS (SELECT mac, closed_at, min(opened_at) AS opened_at FROM o GROUP BY mac, closed_at)
SELECT mac, opened_at, opened_at + INTERVAL 30 MINUTE AS alert_at FROM openings
WHERE (closed_at IS NULL OR closed_at > opened_at + INTERVAL 30 MINUTE)
  AND opened_at + INTERVAL 30 MINUTE <= (SELECT max(created_at) FROM detections)
