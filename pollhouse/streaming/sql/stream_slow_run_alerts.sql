SELECT collector_id, endpoint, time_bucket(INTERVAL 15 MINUTE, logged_at) AS window_start, count(*) AS runs,
       avg(duration_seconds) AS mean_seconds, max(duration_seconds) AS max_seconds
FROM (SELECT DISTINCT * FROM run_log)
WHERE event_type = 'endpoint_completion' AND isfinite(duration_seconds)
GROUP BY collector_id, endpoint, window_start
HAVING mean_seconds > 300
