WITH requests AS (
    SELECT DISTINCT endpoint, run_at, seq, collector_id, ifnull(key_name, 'default') AS key_name, requested_at
    FROM api_responses
), spaced AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY collector_id, key_name ORDER BY requested_at) AS pause
    FROM requests
), minutes AS (
    SELECT collector_id, key_name, date_trunc('minute', requested_at) AS minute_start, count(*) AS requests,
           count(*) FILTER (pause < INTERVAL 1 SECOND) AS too_soon, ifnull(c."defaults".rate_limit, 60) AS rate_limit
    FROM spaced
    LEFT JOIN collector_configs c USING (collector_id)
    GROUP BY ALL
)
SELECT *, requests > rate_limit AS over_limit FROM minutes
