SELECT faction_id, id, name, level, is_in_oc,
       replace(strftime(m.server_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS server_timestamp,
       replace(strftime(m.last_action_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_action_timestamp,
       strftime(m.server_timestamp, '%Y-%m-%d') AS snapshot_date,
       replace(strftime(m.server_timestamp, '%H:%M:%S.%f'), '.000000', '') AS snapshot_time
FROM faction_members m
