-- Detections of 2026-12-01 .. 2026-12-07 by event date, with that date.
SELECT *, CAST(created_at AS DATE) AS event_date FROM detections
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-07'
