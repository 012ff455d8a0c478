WITH mixes AS (
    SELECT requests.url_path, took, count(linked.event_id) AS carried,
           CASE count(DISTINCT linked.cache_status)
               WHEN 0 THEN 'NONE' WHEN 1 THEN max(linked.cache_status) ELSE 'MIXED' END AS cache_mix
    FROM {{logged_requests}} requests
    LEFT JOIN {{linked_predictions}} linked ON request_event_id = requests.event_id
    WHERE requests.url_path IS NOT NULL
    GROUP BY requests.event_id, requests.url_path, took
)
SELECT url_path, cache_mix, count(*) AS n_requests, sum(carried)::BIGINT AS n_predictions,
       median(took) AS median_ms
FROM mixes GROUP BY ALL
