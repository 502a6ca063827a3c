WITH marked AS (
    SELECT *, server_timestamp >= max(server_timestamp) OVER () - INTERVAL 1 HOUR AS is_recent FROM crime_rows
)
SELECT faction_id, max(server_timestamp) AS latest_at, count(*) FILTER (is_recent) AS recent_rows,
       bool_or(is_recent) AS is_fresh,
       ifnull((list(id ORDER BY server_timestamp DESC, id DESC) FILTER (is_recent))[:5], []) AS newest_ids
FROM marked
GROUP BY faction_id
