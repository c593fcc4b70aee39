-- Detections inside the standard week, inclusive.
SELECT * FROM detections WHERE created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-08 00:00:00'
