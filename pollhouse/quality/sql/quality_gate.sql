WITH stored_rows AS (
    SELECT 'crime_rows' AS table_name, faction_id, [UNPACK(COLUMNS(* EXCLUDE (faction_id))::VARCHAR)] AS cells
    FROM (SELECT * REPLACE (nullif(slots_user_progress, 'nan'::DOUBLE) AS slots_user_progress) FROM crime_rows)
    UNION ALL
    SELECT 'faction_members', faction_id, [UNPACK(COLUMNS(* EXCLUDE (faction_id))::VARCHAR)] FROM faction_members
    UNION ALL
    SELECT 'member_history', faction_id, [UNPACK(COLUMNS(* EXCLUDE (faction_id))::VARCHAR)] FROM member_history
)
SELECT table_name, faction_id, count(*) AS total_rows,
       100 * sum(len(cells) - list_count(cells)) / sum(len(cells)) AS null_percentage,
       count(*) - count(DISTINCT cells) AS duplicate_rows,
       null_percentage > 10 AS null_alert, 20 * duplicate_rows > total_rows AS duplicate_alert
FROM stored_rows
GROUP BY table_name, faction_id
