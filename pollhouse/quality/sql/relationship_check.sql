WITH mentions AS (
    SELECT faction_id, id, column_name, missing_id,
           column_name IN ('slots_user_id', 'rewards_payout_paid_by') AS is_member
    FROM crime_rows
    UNPIVOT (missing_id FOR column_name IN (
        slots_user_id, rewards_payout_paid_by, slots_item_requirement_id, rewards_items_id))
)
SELECT faction_id, column_name, missing_id, count(*) AS row_count, count(DISTINCT id) AS crimes,
       is_member AND missing_id IN (SELECT id FROM faction_members) AS found_elsewhere
FROM mentions
WHERE CASE WHEN is_member
           THEN missing_id NOT IN (SELECT m.id FROM faction_members m WHERE m.faction_id = mentions.faction_id)
           ELSE missing_id NOT IN (SELECT id FROM item_catalog) END
GROUP BY faction_id, column_name, missing_id, is_member
