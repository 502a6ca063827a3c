WITH weighted_rows AS (
    SELECT faction_id, name, difficulty, date_sub('hour', planning_at, ready_at) AS hours,
           count(*) OVER instance AS n,
           count(*) FILTER (rewards_respect IS NOT NULL OR rewards_money IS NOT NULL) OVER instance AS m,
           max(rewards_respect::HUGEINT) OVER instance AS respect,
           max(rewards_money::HUGEINT) OVER instance AS money
    FROM crime_rows
    WINDOW instance AS (PARTITION BY faction_id, name, id)
), kinds AS (
    SELECT faction_id, name, min(difficulty) AS difficulty,
           round(sum(m * respect) / sum(m) FILTER (respect IS NOT NULL))::BIGINT AS avg_respect,
           round(sum(greatest(m, 1) * hours) / sum(24 * greatest(m, 1)) FILTER (hours IS NOT NULL))::BIGINT AS days,
           max(n) AS positions,
           round(sum(m * money) / sum(m) FILTER (money IS NOT NULL))::BIGINT AS avg_reward
    FROM weighted_rows
    GROUP BY faction_id, name
)
SELECT *,
       round(avg_reward / positions)::BIGINT AS pay_per_position,
       round(avg_reward / positions / nullif(days, 0))::BIGINT AS pay_per_position_day
FROM kinds
