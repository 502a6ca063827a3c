WITH marked AS (
    SELECT object_path, table_name, created_at,
           row_number() OVER (PARTITION BY table_name, date_trunc('day', created_at)
                              ORDER BY created_at DESC, object_path DESC) = 1
           AND dense_rank() OVER (PARTITION BY table_name ORDER BY date_trunc('day', created_at) DESC) <= 7
           AS keep_daily,
           row_number() OVER (PARTITION BY table_name, date_trunc('week', created_at)
                              ORDER BY created_at DESC, object_path DESC) = 1
           AND dense_rank() OVER (PARTITION BY table_name ORDER BY date_trunc('week', created_at) DESC) <= 4
           AS keep_weekly,
           row_number() OVER (PARTITION BY table_name, date_trunc('month', created_at)
                              ORDER BY created_at DESC, object_path DESC) = 1
           AND dense_rank() OVER (PARTITION BY table_name ORDER BY date_trunc('month', created_at) DESC) <= 3
           AS keep_monthly
    FROM backup_objects
    WHERE starts_with(object_path, 'backups/') AND table_name IS NOT NULL
)
SELECT *, NOT (keep_daily OR keep_weekly OR keep_monthly) AS is_expired FROM marked
