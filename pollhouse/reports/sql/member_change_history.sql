WITH kept AS (
    SELECT faction_id, member_id, server_timestamp, name, level, position
    FROM member_history
    QUALIFY row_number() OVER (PARTITION BY faction_id, member_id, server_timestamp
                               ORDER BY level DESC NULLS LAST, name DESC, position DESC NULLS LAST) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY faction_id, member_id ORDER BY server_timestamp)
              - row_number() OVER (PARTITION BY faction_id, member_id, name, level, position ORDER BY server_timestamp)
              AS series
    FROM kept
)
SELECT faction_id, member_id, min(server_timestamp) AS valid_from,
       lead(min(server_timestamp)) OVER (PARTITION BY faction_id, member_id ORDER BY min(server_timestamp)) AS valid_to,
       name, level, position, count(*) AS snapshots
FROM numbered
GROUP BY faction_id, member_id, name, level, position, series
