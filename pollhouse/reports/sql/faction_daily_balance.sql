WITH closings AS (
    SELECT faction_id, server_timestamp::DATE AS polled_on, money, points,
           count(DISTINCT server_timestamp) OVER (PARTITION BY faction_id, polled_on) AS snapshots
    FROM faction_currency
    QUALIFY row_number() OVER (
        PARTITION BY faction_id, polled_on ORDER BY server_timestamp DESC, money DESC, points DESC) = 1
), calendar AS (
    SELECT faction_id, unnest(generate_series(min(polled_on), max(polled_on), INTERVAL 1 DAY))::DATE AS balance_date
    FROM closings
    GROUP BY faction_id
)
SELECT calendar.faction_id, balance_date, if(balance_date = polled_on, snapshots, 0) AS snapshots, money, points,
       money - lag(money) OVER by_day AS money_change, points - lag(points) OVER by_day AS points_change
FROM calendar
ASOF JOIN closings ON calendar.faction_id = closings.faction_id AND balance_date >= polled_on
WINDOW by_day AS (PARTITION BY calendar.faction_id ORDER BY balance_date)
