WITH polls AS (
    SELECT 'faction_basic' AS table_name, id AS faction_id, server_timestamp FROM faction_basic
    UNION
    SELECT 'faction_currency', faction_id, server_timestamp FROM faction_currency
), neighbours AS (
    SELECT table_name, faction_id,
           lag(server_timestamp) OVER (PARTITION BY table_name, faction_id ORDER BY server_timestamp) AS gap_from,
           server_timestamp AS gap_to
    FROM polls
)
SELECT *, round(date_diff('microsecond', gap_from, gap_to) / 43200e6)::BIGINT - 1 AS missed_polls
FROM neighbours
WHERE gap_to >= gap_from + INTERVAL 18 HOUR
