WITH prefixes AS (
    SELECT *, left(object_path, unnest(generate_series(1, length(object_path)))) AS folder
    FROM backup_objects
    WHERE starts_with(object_path, 'backups/')
)
SELECT folder, (length(folder) - length(replace(folder, '/', '')))::INTEGER AS depth, count(*) AS objects,
       sum(size_bytes)::BIGINT AS total_bytes, count(DISTINCT table_name) AS table_count, max(created_at) AS newest_at
FROM prefixes
WHERE ends_with(folder, '/')
GROUP BY folder
