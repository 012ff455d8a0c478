-- The distinct request events, with "took" as their duration where it is finite.
SELECT DISTINCT *, if(isfinite(duration_ms), duration_ms, NULL) AS took
FROM service_events WHERE event_name = 'request'
