WITH cells AS (
    UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM crime_rows)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
), typed AS (
    SELECT column_name,
           cell.text IS NULL OR (cell.type = 'DOUBLE' AND cell.text = 'nan') AS is_null,
           CASE WHEN cell.type IN ('BIGINT', 'DOUBLE') AND NOT is_null THEN TRY_CAST(cell.text AS DOUBLE) END AS number,
           CASE WHEN cell.type = 'VARCHAR' THEN cell.text END AS text
    FROM cells
)
SELECT column_name, count(is_null) AS total_rows, count(*) FILTER (is_null) AS null_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       sum((text = '')::INTEGER)::BIGINT AS empty_count, nullif(count(DISTINCT text), 0) AS unique_count
FROM (DESCRIBE crime_rows)
LEFT JOIN typed USING (column_name)
GROUP BY column_name
