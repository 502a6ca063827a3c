WITH snapshots AS (
    SELECT id AS faction_id, server_timestamp, max(respect) AS respect
    FROM faction_basic
    WHERE respect != 0
    GROUP BY ALL
), points AS (
    SELECT *, date_diff('microsecond', max(server_timestamp) OVER (PARTITION BY faction_id), server_timestamp)
              / 86400e6 AS days_from_end
    FROM snapshots
)
SELECT faction_id, count(*) AS snapshots, max(server_timestamp) AS last_at,
       regr_slope(respect, days_from_end) AS respect_per_day,
       regr_intercept(respect, days_from_end) + 7 * regr_slope(respect, days_from_end) AS forecast_respect
FROM points
GROUP BY faction_id
HAVING count(*) >= 3
