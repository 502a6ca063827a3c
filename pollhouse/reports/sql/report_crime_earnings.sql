WITH paid AS (
    SELECT faction_id, rewards_payout_paid_at::DATE AS payout_date, id AS crime_id, name AS crime_name,
           rewards_money AS money,
           rewards_payout_type IS NOT DISTINCT FROM 'balance' AS is_split,
           rewards_payout_percentage::DOUBLE / 100 AS crew_fraction
    FROM crime_rows
    WHERE status = 'Successful' AND rewards_payout_paid_at IS NOT NULL AND rewards_money > 0
)
SELECT faction_id, payout_date, crime_id, crime_name,
       sum(money)::VARCHAR AS total_money,
       sum(if(is_split, round(money * (1 - crew_fraction))::HUGEINT, 0))::VARCHAR AS faction_money,
       sum(if(is_split, round(money * crew_fraction)::HUGEINT, money))::VARCHAR AS participant_money
FROM paid
GROUP BY faction_id, payout_date, crime_id, crime_name
QUALIFY row_number() OVER (PARTITION BY faction_id ORDER BY payout_date, crime_id, crime_name) <= 100
