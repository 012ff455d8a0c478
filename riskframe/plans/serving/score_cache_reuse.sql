WITH scored AS MATERIALIZED {{scored_items}}, arrivals AS (SELECT * FROM scored WHERE cache_up)
SELECT capture_id, item_no, if(opens, 'MISS', 'HIT') AS cache_status,
       opener.capture_id AS source_capture_id, probability
FROM {{cache_walk}}
UNION ALL
SELECT capture_id, item_no, 'BYPASS', capture_id, probability FROM scored WHERE NOT cache_up
