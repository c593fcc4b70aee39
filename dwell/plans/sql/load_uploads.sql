-- Per upload: usable when the body is a JSON object whose eventos is a non-empty array.
WITH u AS (
    SELECT batch_id, received_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.eventos') = 'ARRAY'
                THEN CAST(json_array_length(body, '$.eventos') AS INTEGER) ELSE 0 END AS n_elements
    FROM uploads
)
SELECT batch_id, received_at, n_elements > 0 AS valid, n_elements FROM u
