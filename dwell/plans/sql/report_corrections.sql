-- Device-days whose open time or openings differ with and without the readings that arrived after a later day began.
WITH d AS (SELECT id, upper(mac) AS mac, created_at, state, CAST(created_at AS DATE) AS day FROM detections),
first_of_day AS (SELECT mac, day, min(id) AS id FROM d GROUP BY mac, day),
published AS (
    SELECT a.mac, a.day, min(b.id) AS id FROM first_of_day a JOIN first_of_day b ON a.mac = b.mac AND b.day > a.day
    GROUP BY a.mac, a.day
),
marked AS (SELECT d.*, d.id > p.id AS late FROM d JOIN published p ON d.mac = p.mac AND d.day = p.day),
before AS (
    SELECT o.mac, o.day, sum(date_diff('second', o.created_at, c.created_at)) AS seconds, count(c.created_at) AS n
    FROM (FROM marked WHERE state = 1 AND NOT late) o
    ASOF JOIN (FROM marked WHERE state = 0 AND NOT late) c ON o.mac = c.mac AND o.day = c.day AND c.created_at > o.created_at
    GROUP BY o.mac, o.day
),
after AS (
    SELECT o.mac, o.day, sum(date_diff('second', o.created_at, c.created_at)) AS seconds, count(c.created_at) AS n
    FROM (FROM marked WHERE state = 1) o
    ASOF JOIN (FROM marked WHERE state = 0) c ON o.mac = c.mac AND o.day = c.day AND c.created_at > o.created_at
    GROUP BY o.mac, o.day
),
late AS (SELECT mac, day, count(*) AS n FROM marked WHERE late GROUP BY mac, day)
SELECT l.mac, l.day, CAST(coalesce(b.seconds, 0) AS BIGINT) AS published_seconds, CAST(coalesce(a.seconds, 0) AS BIGINT) AS final_seconds,
       coalesce(b.n, 0) AS published_count, coalesce(a.n, 0) AS final_count, l.n AS late_readings
FROM late l LEFT JOIN before b ON l.mac = b.mac AND l.day = b.day LEFT JOIN after a ON l.mac = a.mac AND l.day = a.day
WHERE coalesce(b.seconds, 0) <> coalesce(a.seconds, 0) OR coalesce(b.n, 0) <> coalesce(a.n, 0)
