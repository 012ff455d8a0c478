-- Each distinct prediction with the first request of its call that ends within a minute.
SELECT DISTINCT ON (p.event_id) p.event_id, p.request_id, p.probability, r.event_id AS request_event_id,
       r.url_path, r.status_code, r.duration_ms, p.cache_status
FROM service_events p
LEFT JOIN service_events r
    ON r.event_name = 'request' AND r.instance_name = p.instance_name AND r.request_id = p.request_id
   AND r.event_time BETWEEN p.event_time AND p.event_time + INTERVAL 60 SECOND
WHERE p.event_name = 'prediction'
ORDER BY p.event_id, r.event_time, r.event_id
