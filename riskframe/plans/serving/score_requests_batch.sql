WITH scored AS MATERIALIZED {{scored_items}}
SELECT capture_id, item_no, 200 AS status_code, probability, decision, threshold FROM scored
UNION ALL
SELECT DISTINCT capture_id, -1,
       if(model_version IN (SELECT model_version FROM {{servable_bundles}}), 422, 503), NULL, NULL, NULL
FROM score_requests ANTI JOIN scored USING (capture_id)
