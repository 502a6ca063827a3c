WITH listed AS (
    SELECT *,
           [slots_user_progress, slots_success_chance, slots_crime_pass_rate, rewards_payout_percentage] AS percentages,
           list_filter([created_at, planning_at, ready_at, executed_at, rewards_payout_paid_at],
                       lambda stage: stage IS NOT NULL) AS stages
    FROM crime_rows
), broken AS (
    SELECT faction_id, id AS crime_id, unnest([
        if(difficulty < 1 OR difficulty > 10, 'difficulty', NULL),
        if(len(list_filter(percentages, lambda p: p < 0 OR p > 100 OR isnan(p))) > 0, 'percent', NULL),
        if(least(rewards_money, rewards_respect, rewards_items_quantity) < 0, 'negative_reward', NULL),
        if(stages != list_sort(stages), 'time_order', NULL),
        if(executed_at > server_timestamp, 'future', NULL)
    ]) AS rule
    FROM listed
)
SELECT faction_id, crime_id, rule, count(*) AS row_count FROM broken WHERE rule IS NOT NULL GROUP BY ALL
