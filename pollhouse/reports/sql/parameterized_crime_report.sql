SELECT faction_id, difficulty, count(DISTINCT id) AS crimes, count(DISTINCT slots_user_id) AS members,
       max(executed_at) AS last_executed_at
FROM crime_rows
WHERE status = 'Successful' AND difficulty >= 5 AND name != 'Admiral''s Last Toast'
GROUP BY faction_id, difficulty
