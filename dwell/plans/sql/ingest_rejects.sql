-- Elements of stopped uploads at or after the stopping element, with the reason.
WITH u AS (
    SELECT batch_id, received_at, body,
           CASE WHEN json_valid(body) THEN
                CASE WHEN json_type(body) = 'OBJECT' THEN
                     CASE WHEN json_type(body, '$.eventos') = 'ARRAY' THEN json_array_length(body, '$.eventos') > 0
                          ELSE false END
                     ELSE false END
                ELSE false END AS valid
    FROM uploads
),
vu AS (SELECT batch_id, received_at, CASE WHEN valid THEN body END AS body,
              CASE WHEN valid THEN CAST(json_array_length(body, '$.eventos') AS BIGINT) ELSE 0 END AS n
       FROM u),
el AS (
    SELECT vu.batch_id, vu.received_at, CAST(g.i AS INTEGER) AS pos,
           json_extract(vu.body, '$.eventos[' || CAST(g.i AS VARCHAR) || ']') AS e
    FROM vu, LATERAL (SELECT unnest(range(vu.n)) AS i) g
),
f AS (
    SELECT batch_id, received_at, pos,
           json_type(e) = 'NULL' AS is_null,
           json_extract_string(e, '$.mac') AS mac_text,
           json_type(e, '$.estatus') AS t_sta, json_extract_string(e, '$.estatus') AS x_sta,
           json_type(e, '$.bateria') AS t_bat, json_extract_string(e, '$.bateria') AS x_bat,
           json_type(e, '$.tiempoEncendido') AS t_upt, json_extract_string(e, '$.tiempoEncendido') AS x_upt,
           json_type(e, '$.segundosExtra') AS t_off, json_extract_string(e, '$.segundosExtra') AS x_off
    FROM el
),
v AS (
    SELECT batch_id, received_at, pos, is_null, mac_text,
           (NOT is_null) AND (mac_text IS NULL OR mac_text = '') AS skipped,
           CASE WHEN t_sta = 'BOOLEAN' THEN CASE WHEN x_sta = 'true' THEN 1 ELSE 0 END
                WHEN t_sta IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(x_sta AS HUGEINT)
                WHEN t_sta = 'DOUBLE' AND TRY_CAST(x_sta AS DOUBLE) = floor(TRY_CAST(x_sta AS DOUBLE)) THEN TRY_CAST(TRY_CAST(x_sta AS DOUBLE) AS HUGEINT)
                WHEN t_sta = 'VARCHAR' AND regexp_full_match(trim(x_sta), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(x_sta) AS HUGEINT) END AS state,
           CASE WHEN t_bat IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(x_bat AS HUGEINT)
                WHEN t_bat = 'DOUBLE' AND TRY_CAST(x_bat AS DOUBLE) = floor(TRY_CAST(x_bat AS DOUBLE)) THEN TRY_CAST(TRY_CAST(x_bat AS DOUBLE) AS HUGEINT)
                WHEN t_bat = 'VARCHAR' AND regexp_full_match(trim(x_bat), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(x_bat) AS HUGEINT) END AS battery,
           CASE WHEN t_upt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(x_upt AS HUGEINT)
                WHEN t_upt = 'DOUBLE' AND TRY_CAST(x_upt AS DOUBLE) = floor(TRY_CAST(x_upt AS DOUBLE)) THEN TRY_CAST(TRY_CAST(x_upt AS DOUBLE) AS HUGEINT)
                WHEN t_upt = 'VARCHAR' AND regexp_full_match(trim(x_upt), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(x_upt) AS HUGEINT) END AS uptime,
           coalesce(CASE WHEN t_off IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(x_off AS HUGEINT)
                WHEN t_off = 'DOUBLE' AND TRY_CAST(x_off AS DOUBLE) = floor(TRY_CAST(x_off AS DOUBLE)) THEN TRY_CAST(TRY_CAST(x_off AS DOUBLE) AS HUGEINT)
                WHEN t_off = 'VARCHAR' AND regexp_full_match(trim(x_off), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(x_off) AS HUGEINT) END, 0) AS offset_s
    FROM f
),
r AS (
    SELECT *,
           CASE WHEN skipped THEN NULL
                WHEN is_null THEN 'null_element'
                WHEN length(mac_text) > 17 THEN 'mac_too_long'
                WHEN NOT coalesce(state BETWEEN -128 AND 127, false) THEN 'bad_state'
                WHEN NOT coalesce(battery BETWEEN 0 AND 255, false) THEN 'bad_battery'
                WHEN NOT coalesce(uptime BETWEEN 0 AND 4294967295, false) THEN 'bad_uptime' END AS reason
    FROM v
),
w AS (
    SELECT *,
           sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY batch_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS errors,
           sum(CASE WHEN NOT skipped AND NOT is_null THEN offset_s ELSE 0 END) OVER (PARTITION BY batch_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS offsets
    FROM r
),
o AS (
    SELECT *, CASE WHEN errors > 0 THEN 'rejected' WHEN skipped THEN 'skipped' ELSE 'stored' END AS outcome
    FROM w
)
SELECT batch_id, pos, CASE WHEN reason IS NOT NULL AND errors = 1 THEN reason ELSE 'after_error' END AS reason
FROM o WHERE outcome = 'rejected'
