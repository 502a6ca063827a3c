WITH fields AS (
    SELECT version_id, (generate_subscripts(field_list, 1) - 1)::INTEGER AS field_no, unnest(field_list) AS f
    FROM schema_versions
), faults AS (
    SELECT version_id, field_no, unnest([
        CASE WHEN ifnull(f.name, '') = '' THEN 'missing_name'
             WHEN NOT regexp_full_match(f.name, '[A-Za-z_][A-Za-z0-9_]*') THEN 'bad_name' END,
        CASE WHEN upper(f.type) NOT IN (
            'STRING', 'BYTES', 'INTEGER', 'INT64', 'FLOAT', 'FLOAT64', 'BOOLEAN', 'BOOL', 'TIMESTAMP', 'DATE', 'TIME',
            'DATETIME', 'RECORD', 'STRUCT', 'NUMERIC', 'BIGNUMERIC', 'GEOGRAPHY') THEN 'bad_type' END,
        CASE WHEN upper(f.mode) NOT IN ('NULLABLE', 'REQUIRED', 'REPEATED') THEN 'bad_mode' END,
        CASE WHEN length(f.description) > 1024 THEN 'long_description' END
    ]) AS rule, f.name AS field_name
    FROM fields
)
SELECT * FROM faults WHERE rule IS NOT NULL
UNION ALL
SELECT version_id, -1, 'empty_schema', NULL FROM schema_versions WHERE ifnull(len(field_list), 0) = 0
