WITH entries AS (
    SELECT *, entry_no < max(entry_no) OVER (PARTITION BY collector_id, e.name) AS has_successor
    FROM (SELECT collector_id, key_names, (generate_subscripts(endpoints, 1) - 1)::INTEGER AS entry_no,
                 unnest(endpoints) AS e
          FROM collector_configs)
), checked AS (
    SELECT collector_id, entry_no, unnest([
        if(ifnull(e.name, '') = '', 'missing_name', NULL),
        if(e.name != '' AND has_successor, 'shadowed', NULL),
        if(e.name != '' AND NOT list_has_any(string_split(lower(e.name), '_'),
                                             ['crimes', 'members', 'items', 'basic', 'currency', 'user']),
           'no_processor', NULL),
        if(e.storage_mode NOT IN ('append', 'replace'), 'bad_storage_mode', NULL),
        if(list_contains(key_names, ifnull(e.api_key, 'default')), NULL, 'missing_key'),
        if(e.url != '', NULL, 'missing_url'),
        if(len(string_split(e.table_name, '.')) = 3 AND NOT list_contains(string_split(e.table_name, '.'), ''),
           NULL, 'bad_table')
    ]) AS problem, e.name AS endpoint
    FROM entries
)
SELECT * FROM checked WHERE problem IS NOT NULL
