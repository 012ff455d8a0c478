WITH arrivals AS MATERIALIZED {{accepted_items}}
SELECT capture_id, item_no, model_version, received_at,
       count(*) OVER (PARTITION BY opener) - 1 AS n_suppressed
FROM {{cache_walk}}
QUALIFY opens
