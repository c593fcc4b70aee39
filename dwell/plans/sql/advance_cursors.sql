-- Cursors moved past every wake cycle's accepted events, never back.
WITH RECURSIVE e AS (SELECT DISTINCT mac, wake_id, seq, t_ms, level FROM edges),
nx AS (
    SELECT a.mac, a.wake_id, a.seq, min(b.seq) AS next_seq
    FROM e a LEFT JOIN e b
      ON b.mac = a.mac AND b.wake_id = a.wake_id AND b.seq > a.seq
     AND b.t_ms - a.t_ms >= 400 AND b.level <> a.level
    GROUP BY a.mac, a.wake_id, a.seq
),
seed AS (SELECT mac, wake_id, min(seq) AS seq FROM e GROUP BY mac, wake_id),
chain(mac, wake_id, n, seq) AS (
    SELECT mac, wake_id, 0, seq FROM seed
    UNION ALL
    SELECT c.mac, c.wake_id, c.n + 1, x.next_seq
    FROM chain c JOIN nx x ON x.mac = c.mac AND x.wake_id = c.wake_id AND x.seq = c.seq
    WHERE x.next_seq IS NOT NULL AND c.n < 19
),
acc AS (
    SELECT c.mac, c.wake_id, CAST(c.n AS BIGINT) AS seq, c.seq AS src_seq, e.t_ms, e.level
    FROM chain c JOIN e ON e.mac = c.mac AND e.wake_id = c.wake_id AND e.seq = c.seq
),
gaps AS (
    SELECT mac, wake_id, seq, t_ms, level,
           coalesce(t_ms - lag(t_ms) OVER (PARTITION BY mac, wake_id ORDER BY seq), 0) AS gap_ms
    FROM acc
),
cur AS (SELECT DISTINCT mac, wake_id, next_seq FROM cursors),
cnt AS (SELECT mac, wake_id, count(*) AS accepted FROM acc GROUP BY mac, wake_id)
SELECT coalesce(c.mac, n.mac) AS mac, coalesce(c.wake_id, n.wake_id) AS wake_id,
       CAST(greatest(coalesce(c.next_seq, 0), coalesce(n.accepted, 0)) AS BIGINT) AS next_seq
FROM cur c FULL OUTER JOIN cnt n ON c.mac = n.mac AND c.wake_id = n.wake_id
