-- Activity bursts per device on the stream: a new session after more than 60 s of quiet.
WITH d AS (
    SELECT upper(mac) AS mac, id, created_at, state,
           lag(created_at) OVER (PARTITION BY upper(mac) ORDER BY created_at, id) AS prev
    FROM detections
),
f AS (SELECT *, CASE WHEN prev IS NULL OR date_diff('second', prev, created_at) > 60 THEN 1 ELSE 0 END AS new_session FROM d),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY mac ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT mac, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS readings,
       count(*) FILTER (WHERE state = 1) AS opens
FROM g GROUP BY mac, sid
