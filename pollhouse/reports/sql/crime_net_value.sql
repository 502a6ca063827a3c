WITH successes AS (
    SELECT * FROM crime_rows WHERE status = 'Successful'
), prices AS (
    SELECT id AS item_id, max(value_market_price) AS price FROM item_catalog GROUP BY id
), cash AS (
    SELECT faction_id, id, ifnull(max(rewards_money), 0) AS money FROM successes GROUP BY ALL
), loot AS (
    SELECT faction_id, id, sum(price::HUGEINT * quantity) AS worth
    FROM (SELECT faction_id, id, rewards_items_id AS item_id, max(rewards_items_quantity) AS quantity
          FROM successes GROUP BY ALL)
    JOIN prices USING (item_id)
    GROUP BY ALL
), consumed AS (
    SELECT faction_id, id, sum(price) AS worth
    FROM (SELECT DISTINCT faction_id, id, slots_position, slots_user_id, slots_item_requirement_id AS item_id
          FROM successes WHERE NOT slots_item_requirement_is_reusable)
    JOIN prices USING (item_id)
    GROUP BY ALL
)
SELECT faction_id, id AS crime_id, money, try_cast(ifnull(loot.worth, 0) AS BIGINT) AS loot_value,
       try_cast(ifnull(consumed.worth, 0) AS BIGINT) AS consumed_cost,
       try_cast(money + ifnull(loot.worth, 0) - ifnull(consumed.worth, 0) AS BIGINT) AS net_value
FROM cash
LEFT JOIN loot USING (faction_id, id)
LEFT JOIN consumed USING (faction_id, id)
