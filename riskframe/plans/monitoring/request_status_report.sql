SELECT event_time::DATE AS event_day, http_method, url_path, status_code, count(*) AS n_requests,
       median(took) AS p50_ms,
       list(took ORDER BY took NULLS LAST)[greatest(1, 95 * count(took) // 100)] AS p95_ms
FROM {{logged_requests}}
GROUP BY ALL
