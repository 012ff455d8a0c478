SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n_predictions,
       count(*) FILTER (decision) AS n_flagged, count(*) FILTER (cache_status = 'HIT') AS n_hits,
       avg(probability) FILTER (isfinite(probability)) AS mean_probability,
       count(*) FILTER (isfinite(probability) AND isfinite(threshold)
                        AND decision <> (probability >= threshold)) AS n_inconsistent
FROM (SELECT DISTINCT * FROM service_events WHERE event_name = 'prediction')
GROUP BY ALL
