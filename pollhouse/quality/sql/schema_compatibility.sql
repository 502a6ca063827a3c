WITH versions AS (
    SELECT *, lag(version_id) OVER (PARTITION BY table_name ORDER BY proposed_at, version_id) AS previous_version_id
    FROM schema_versions
), fields AS (
    SELECT version_id, f.name AS name, upper(ifnull(f.type, 'STRING')) AS type,
           upper(ifnull(f.mode, 'NULLABLE')) = 'REQUIRED' AS is_required
    FROM (SELECT version_id, generate_subscripts(field_list, 1) AS place, unnest(field_list) AS f FROM versions)
    WHERE f.name != ''
    QUALIFY place = max(place) OVER (PARTITION BY version_id, f.name)
), earlier_fields AS (
    SELECT versions.version_id, name, type, is_required
    FROM versions
    JOIN fields ON fields.version_id = previous_version_id
), changes AS (
    SELECT version_id, name, unnest([
        if(was.is_required AND now.type IS NULL, 'required_removed', NULL),
        if(was.type != now.type, 'type_changed', NULL),
        if(was.is_required AND NOT now.is_required, 'required_relaxed', NULL),
        if(was.type IS NULL AND now.is_required AND table_rows > 0, 'required_added', NULL)
    ]) AS rule
    FROM earlier_fields was
    FULL JOIN fields now USING (version_id, name)
    JOIN versions USING (version_id)
    WHERE previous_version_id IS NOT NULL
)
SELECT version_id, table_name, previous_version_id,
       ifnull(list_sort(list(rule || ':' || name) FILTER (rule IS NOT NULL)), []) AS problems,
       count(rule) = 0 AS is_compatible
FROM versions
LEFT JOIN changes USING (version_id)
GROUP BY version_id, table_name, previous_version_id
