WITH arrivals AS MATERIALIZED (SELECT * FROM {{scored_items}} WHERE cache_up)
SELECT capture_id, item_no, model_version, received_at AS stored_at, probability, decision, threshold,
       count(*) OVER (PARTITION BY entry) AS n_writes,
       received_at + INTERVAL 300 SECOND > (SELECT max(received_at) FROM score_requests) AS is_live
FROM {{cache_walk}}
WHERE opens
QUALIFY received_at = max(received_at) OVER (PARTITION BY entry)
