WITH factions AS (
    SELECT faction_id, date_trunc('second', max(server_timestamp)) AS anchor, min(created_at) AS oldest
    FROM crime_rows
    GROUP BY faction_id
), windows AS (
    SELECT faction_id, window_no, anchor - to_days(7 * window_no) AS window_from,
           anchor - to_days(7 * (window_no - 1)) AS window_to
    FROM (SELECT *, unnest(generate_series(1, date_sub('day', oldest, anchor) // 7 + 1))::INTEGER AS window_no
          FROM factions WHERE oldest <= anchor)
), counted AS (
    SELECT windows.*, count(DISTINCT c.id) AS crimes
    FROM windows
    LEFT JOIN crime_rows c ON c.faction_id = windows.faction_id AND c.created_at BETWEEN window_from AND window_to
    GROUP BY ALL
)
SELECT *, min(crimes) OVER (PARTITION BY faction_id ORDER BY window_no) > 0 AS is_reached FROM counted
