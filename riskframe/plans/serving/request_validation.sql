SELECT * FROM (
    SELECT capture_id, item_no, '' AS field_name,
           coalesce(fault, if(json_type(item) = 'OBJECT', NULL, 'not_object')) AS error_type
    FROM {{request_items}}
    UNION ALL
    SELECT capture_id, item_no, field_name,
           CASE WHEN column_name IS NULL THEN 'unknown_field'
                WHEN kind = 'NULL' THEN NULL
                WHEN x IS NULL AND word IS NULL THEN 'bad_type'
                WHEN NOT isfinite(x) THEN 'not_finite'
                WHEN input_group = 'binary' AND x NOT BETWEEN 0 AND 1 THEN 'out_of_range' END
    FROM {{request_fields}}
) WHERE error_type IS NOT NULL
