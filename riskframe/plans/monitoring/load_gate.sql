WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(status_code) AS n_requests,
           count(*) - count(status_code) AS n_exceptions,
           coalesce(avg((status_code >= 400)::INT), 0) AS fail_ratio,
           list(took ORDER BY took) FILTER (status_code IS NOT NULL AND took IS NOT NULL) AS times
    FROM {{logged_requests}} GROUP BY ALL
)
SELECT * EXCLUDE times, coalesce(times[greatest(1, 95 * len(times) // 100)], 0) AS p95_ms,
       concat_ws(',', if(n_requests < 100, 'requests', NULL), if(fail_ratio > 0.01, 'fail_ratio', NULL),
                 if(p95_ms > 5000, 'p95', NULL), if(n_exceptions > 0, 'exceptions', NULL)) AS breaches,
       breaches = '' AS passed
FROM hours
