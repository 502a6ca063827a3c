WITH snapshots AS (
    SELECT faction_id, server_timestamp AS changed_at, list(DISTINCT member_id) AS present
    FROM member_history
    GROUP BY ALL
), steps AS (
    SELECT *, lag(changed_at) OVER in_order AS previous_at, lag(present) OVER in_order AS present_before
    FROM snapshots
    WINDOW in_order AS (PARTITION BY faction_id ORDER BY changed_at)
), debuts AS (
    SELECT faction_id, member_id, min(server_timestamp) AS first_seen FROM member_history GROUP BY ALL
)
SELECT faction_id, member_id, changed_at, previous_at,
       CASE WHEN member_id IN present_before THEN 'left'
            WHEN first_seen < changed_at THEN 'rejoined'
            ELSE 'joined' END AS change_type
FROM steps
JOIN debuts USING (faction_id)
WHERE (member_id IN present) != (member_id IN present_before)
