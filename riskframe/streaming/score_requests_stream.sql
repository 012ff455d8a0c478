SELECT capture_id, status_code, count(probability)::INT AS n_scored,
       count(*) FILTER (decision)::INT AS n_flagged, max(probability) AS max_probability,
       if(status_code = 422, max(errors), 0)::INT AS n_errors
FROM {{score_requests_batch}}
LEFT JOIN (SELECT capture_id, count(*) AS errors FROM {{request_validation}} GROUP BY ALL) USING (capture_id)
GROUP BY capture_id, status_code
