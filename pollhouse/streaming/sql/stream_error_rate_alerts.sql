SELECT collector_id, date_trunc('hour', logged_at) AS window_start, count(*) AS runs,
       count(*) FILTER (NOT success) AS failures, failures / runs AS error_rate
FROM (SELECT DISTINCT * FROM run_log)
WHERE event_type = 'endpoint_completion' AND success IS NOT NULL
GROUP BY collector_id, window_start
HAVING 20 * failures > runs
