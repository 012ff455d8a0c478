-- The items of valid requests, each with its payload: the sorted list of its non-null fields.
WITH payloads AS (
    SELECT capture_id, item_no,
           list({'column_name': column_name, 'x': x, 'word': word} ORDER BY column_name) AS payload
    FROM {{request_fields}} WHERE kind <> 'NULL' GROUP BY ALL
)
SELECT capture_id, item_no, received_at, model_version, cache_up, coalesce(payload, []) AS payload
FROM {{request_items}} LEFT JOIN payloads USING (capture_id, item_no)
WHERE capture_id NOT IN (SELECT capture_id FROM {{request_validation}})
