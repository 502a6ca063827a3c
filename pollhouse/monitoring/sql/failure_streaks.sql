WITH runs AS (
    SELECT DISTINCT event_id, collector_id, endpoint, logged_at, success
    FROM run_log
    WHERE event_type = 'endpoint_completion' AND success IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (success) OVER (
        PARTITION BY collector_id, endpoint ORDER BY logged_at DESC, event_id DESC) AS successes_from_here
    FROM runs
)
SELECT first(event_id ORDER BY logged_at, event_id) AS first_event_id, collector_id, endpoint,
       min(logged_at) AS started_at, max(logged_at) FILTER (NOT success) AS last_failed_at,
       count(*) FILTER (NOT success) AS failures, max(logged_at) FILTER (success) AS recovered_at
FROM numbered
GROUP BY collector_id, endpoint, successes_from_here
HAVING failures > 0
