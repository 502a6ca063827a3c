WITH crimes AS (
    SELECT faction_id,
           ifnull(max(CASE WHEN rewards_payout_type = 'balance'
                           THEN rewards_money::HUGEINT * rewards_payout_percentage // 100
                           ELSE rewards_money END), 0) AS pot,
           list_distinct(list(slots_user_id)) AS crew
    FROM crime_rows
    WHERE status = 'Successful' AND rewards_payout_paid_at IS NOT NULL AND rewards_money > 0
    GROUP BY faction_id, id
), earnings AS (
    SELECT faction_id, member_id, count(*) AS crimes, sum(share)::BIGINT AS earned
    FROM (SELECT faction_id, unnest(crew) AS member_id, pot // nullif(len(crew), 0) AS share FROM crimes)
    GROUP BY faction_id, member_id
)
SELECT faction_id, member_id,
       (SELECT max(name) FROM faction_members m
        WHERE m.faction_id = e.faction_id AND m.id = e.member_id) AS member_name,
       crimes, earned, rank() OVER (PARTITION BY faction_id ORDER BY earned DESC) AS earnings_rank
FROM earnings e
