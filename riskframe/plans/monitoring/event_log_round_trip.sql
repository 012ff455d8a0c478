WITH events AS (
    SELECT DISTINCT *, event_name = 'request' AS asked, event_name = 'prediction' AS scored,
           event_name = 'model_loaded' AS loaded
    FROM service_events
)
SELECT event_id, event_name, event_time, severity, if(asked OR scored, request_id, NULL) AS request_id,
       if(asked, http_method, NULL) AS http_method, if(asked, url_path, NULL) AS url_path,
       if(asked, status_code, NULL) AS status_code,
       if(asked AND isfinite(duration_ms), duration_ms, NULL) AS duration_ms,
       if(scored AND isfinite(probability), probability, NULL) AS probability,
       if(scored, decision, NULL) AS decision,
       if(scored AND isfinite(threshold), threshold, NULL) AS threshold,
       if(scored, cache_status, NULL) AS cache_status, if(loaded, model_path, NULL) AS model_path,
       if(loaded, registry_version, NULL) AS registry_version,
       if(loaded AND isfinite(load_ms), load_ms, NULL) AS load_ms
FROM events
