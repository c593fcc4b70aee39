-- Upload bodies posted more than once.
SELECT min(batch_id) AS first_batch_id, count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM uploads GROUP BY body HAVING count(*) > 1
