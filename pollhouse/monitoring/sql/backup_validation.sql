WITH nightly AS (
    SELECT table_name, created_at::DATE AS night, size_bytes
    FROM backup_objects
    WHERE starts_with(object_path, 'backups/') AND table_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, night ORDER BY created_at DESC, object_path DESC) = 1
), calendar AS (
    SELECT table_name,
           unnest(generate_series(min(night), (SELECT max(night) FROM nightly), INTERVAL 1 DAY))::DATE AS night
    FROM nightly
    GROUP BY table_name
)
SELECT table_name, night AS backup_date, size_bytes,
       lag(size_bytes IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY night) AS previous_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing'
            WHEN size_bytes <= 0 THEN 'empty'
            WHEN 2 * size_bytes::HUGEINT < previous_bytes THEN 'shrunk'
            ELSE 'ok' END AS verdict
FROM calendar
LEFT JOIN nightly USING (table_name, night)
