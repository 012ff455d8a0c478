WITH attributed AS (
    SELECT DISTINCT *,
           (SELECT registry_version FROM service_events loads
            WHERE loads.event_name = 'model_loaded' AND loads.instance_name = p.instance_name
              AND loads.event_time <= p.event_time
            ORDER BY loads.event_time DESC, loads.event_id DESC LIMIT 1) AS loaded
    FROM service_events p WHERE event_name = 'prediction'
)
SELECT event_time::DATE AS event_day, coalesce(loaded, -1) AS model_version, count(*) AS n_predictions,
       count(DISTINCT instance_name) AS n_instances, count(*) FILTER (decision) AS n_flagged,
       avg(probability) FILTER (isfinite(probability)) AS mean_probability
FROM attributed GROUP BY ALL
