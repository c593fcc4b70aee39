-- Charge used per battery charge against the charge that wakes and standby time explain.
WITH v AS (SELECT id, upper(mac) AS mac, created_at, battery FROM detections WHERE battery BETWEEN 0 AND 100),
l AS (SELECT *, lag(battery) OVER (PARTITION BY mac ORDER BY created_at, id) AS before FROM v),
c AS (
    SELECT *, sum(CASE WHEN before IS NULL OR battery - before >= 30 THEN 1 ELSE 0 END)
                OVER (PARTITION BY mac ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS charge
    FROM l
),
g AS (
    SELECT mac, charge, arg_min(id, (created_at, id)) AS first_id, min(created_at) AS started_at, max(created_at) AS ended_at,
           count(*) AS events, arg_min(battery, (created_at, id)) - arg_max(battery, (created_at, id)) AS used
    FROM c GROUP BY mac, charge
),
t AS (SELECT *, date_diff('second', started_at, ended_at) AS elapsed, least(7 * events, date_diff('second', started_at, ended_at)) AS active FROM g),
m AS (
    SELECT *, 3000 * CAST(used AS DOUBLE) / 100 AS measured,
           (80 * CAST(active AS DOUBLE) + CAST(0.1 AS DOUBLE) * (elapsed - active)) / 3600 AS expected
    FROM t
)
SELECT first_id, mac, started_at, ended_at, events, used AS used_percent, measured AS measured_mah, expected AS expected_mah,
       CASE WHEN elapsed <> 0 THEN measured / expected END AS ratio
FROM m
