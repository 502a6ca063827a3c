WITH lacking AS (
    SELECT faction_id, slots_item_requirement_id AS item_id,
           count(DISTINCT (id, slots_position, slots_user_id)) AS slots,
           count(DISTINCT id) AS crimes, min(ready_at) AS needed_by
    FROM crime_rows
    WHERE status IN ('Recruiting', 'Planning')
      AND slots_item_requirement_id IS NOT NULL AND slots_item_requirement_is_available = false
    GROUP BY ALL
)
SELECT faction_id, item_id, max(name) AS item_name, slots, crimes, needed_by,
       max(value_market_price) AS unit_price, slots * max(value_market_price) AS total_cost
FROM lacking
LEFT JOIN item_catalog ON id = item_id
GROUP BY faction_id, item_id, slots, crimes, needed_by
