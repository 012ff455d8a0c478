SELECT url_path, count(*) AS n, median(took) AS p50_ms,
       list(took ORDER BY took)[greatest(1, 95 * count(*) // 100)] AS p95_ms,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS elapsed_seconds
FROM {{logged_requests}}
WHERE url_path IS NOT NULL AND took IS NOT NULL
GROUP BY url_path
