-- Battery percent per wake cycle from its latest sample, and the cycle's spread.
WITH pct AS (
    SELECT sample_id, mac, wake_id, t_ms,
           CAST(trunc(CAST(CAST((adc / 1023.0) * 4.2 AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) AS centivolts
    FROM battery_samples
),
pct2 AS (
    SELECT *, least(greatest(CAST(trunc((centivolts - 300) * 100 / 120) AS INTEGER), 0), 100) AS percent FROM pct
)
SELECT mac, wake_id, arg_max(percent, (t_ms, sample_id)) AS percent, count(*) AS samples,
       min(percent) AS min_percent, max(percent) AS max_percent
FROM pct2 GROUP BY mac, wake_id
