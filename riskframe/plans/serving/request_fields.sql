-- One row per field of each item that is an object; the last of a repeated key counts.
WITH fields AS (
    SELECT capture_id, item_no, unnest(json_keys(item)) AS field_name,
           unnest(json_extract(item, '$.*')) AS given, generate_subscripts(json_keys(item), 1) AS place
    FROM {{request_items}} WHERE json_type(item) = 'OBJECT'
), last_given AS (
    SELECT capture_id, item_no, field_name, column_name, input_group,
           coalesce(json_type(given), 'NULL') AS kind, given ->> '$' AS spelled
    FROM fields LEFT JOIN column_specs ON field_name = upper(column_name) AND input_group IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY capture_id, item_no, field_name)
)
SELECT *, if(input_group = 'categorical' AND kind = 'VARCHAR', spelled, NULL) AS word,
       CASE WHEN input_group = 'categorical' THEN NULL
            WHEN kind = 'BOOLEAN' THEN (spelled = 'true')::DOUBLE
            WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR kind = 'VARCHAR'
                 AND regexp_full_match(spelled, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN coalesce(try_cast(spelled AS DOUBLE), 'inf') + 0 END AS x
FROM last_given
