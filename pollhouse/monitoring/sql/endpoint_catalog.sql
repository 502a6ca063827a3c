WITH entries AS (
    SELECT collector_id, "defaults" AS usual, generate_subscripts(endpoints, 1) AS place, unnest(endpoints) AS e
    FROM collector_configs
)
SELECT collector_id, e.name AS endpoint, e.table_name AS table_name,
       ifnull(e.storage_mode, 'append') AS storage_mode, ifnull(e.api_key, 'default') AS api_key,
       ifnull(e.frequency, 'PT15M') AS frequency, ifnull(e.use_time_windows, false) AS use_time_windows,
       ifnull(e.max_retries, usual.max_retries) AS max_retries, ifnull(e.retry_delay, usual.retry_delay) AS retry_delay,
       usual.rate_limit AS rate_limit, usual.timeout AS timeout,
       nullif(e.url, '') || CASE WHEN e.url LIKE '%key=%' THEN ''
                                 WHEN e.url LIKE '%?%' THEN '&key={API_KEY}'
                                 ELSE '?key={API_KEY}' END AS request_url
FROM entries
WHERE e.name != ''
QUALIFY place = max(place) OVER (PARTITION BY collector_id, e.name)
