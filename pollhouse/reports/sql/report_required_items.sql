SELECT crime_rows.faction_id, difficulty, crime_rows.name, slots_position AS position,
       item_catalog.name AS item_needed, slots_item_requirement_is_reusable AS is_reusable
FROM crime_rows
LEFT JOIN item_catalog ON item_catalog.id = slots_item_requirement_id
GROUP BY ALL
