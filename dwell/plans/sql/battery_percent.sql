-- Firmware battery calibration of every ADC sample.
WITH pct AS (
    SELECT sample_id, mac, wake_id, t_ms,
           CAST(trunc(CAST(CAST((adc / 1023.0) * 4.2 AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) AS centivolts
    FROM battery_samples
),
pct2 AS (
    SELECT *, least(greatest(CAST(trunc((centivolts - 300) * 100 / 120) AS INTEGER), 0), 100) AS percent FROM pct
)
SELECT sample_id, mac, wake_id, centivolts, percent FROM pct2
