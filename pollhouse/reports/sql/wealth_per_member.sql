WITH balances AS (
    SELECT faction_id, server_timestamp, max(money) AS money FROM faction_currency GROUP BY ALL
), profiles AS (
    SELECT id, server_timestamp AS profile_at, max(members) AS members FROM faction_basic GROUP BY ALL
)
SELECT balances.*, profile_at, members, money / if(members > 0, members, NULL) AS money_per_member
FROM balances
ASOF LEFT JOIN profiles ON faction_id = id AND server_timestamp >= profile_at
