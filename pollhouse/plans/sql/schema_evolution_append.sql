SELECT * FROM member_history
UNION ALL BY NAME
SELECT faction_id, server_timestamp, id AS member_id, name, level, days_in_faction,
       last_action_timestamp AS last_action, status_state AS status, position, is_in_oc, life_current, life_maximum
FROM faction_members
