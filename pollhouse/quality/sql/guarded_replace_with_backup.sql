WITH passing AS (
    SELECT faction_id, server_timestamp,
           row_number() OVER (PARTITION BY faction_id ORDER BY server_timestamp DESC) AS recency
    FROM (SELECT faction_id, server_timestamp, [UNPACK(COLUMNS(* EXCLUDE (faction_id))::VARCHAR)] AS cells
          FROM member_history)
    GROUP BY faction_id, server_timestamp
    HAVING 10 * sum(len(cells) - list_count(cells)) <= sum(len(cells))
       AND 20 * (count(*) - count(DISTINCT cells)) <= count(*)
)
SELECT if(recency = 1, 'current', 'backup') AS role, member_history.*
FROM member_history
JOIN passing USING (faction_id, server_timestamp)
WHERE recency <= 2
