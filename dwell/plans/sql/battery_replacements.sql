-- Battery jumps of 30 points or more between consecutive valid readings.
WITH d AS (
    SELECT upper(mac) AS mac, id, created_at, battery,
           lag(battery) OVER (PARTITION BY upper(mac) ORDER BY created_at, id) AS before
    FROM detections WHERE battery BETWEEN 0 AND 100
)
SELECT mac, id, created_at AS replaced_at, before, battery AS after FROM d WHERE battery - before >= 30
