WITH roster AS (
    SELECT DISTINCT faction_id, id AS member_id, name, level, days_in_faction, position,
           date_sub('day', last_action_timestamp, server_timestamp) AS days_inactive, is_in_oc
    FROM faction_members
), successes AS (
    SELECT faction_id, slots_user_id AS member_id, id, difficulty,
           ifnull(max(slots_crime_pass_rate) OVER (PARTITION BY faction_id, slots_user_id, difficulty), 0) AS rate,
           date_sub('day', executed_at, server_timestamp) AS age
    FROM crime_rows
    WHERE status = 'Successful'
)
SELECT roster.*,
       count(DISTINCT s.id) FILTER (s.age <= 30) AS crimes_30d,
       count(DISTINCT s.id) FILTER (s.age <= 7) AS crimes_7d,
       greatest(1, max(if(s.rate >= 80, s.difficulty, s.difficulty - 1))) AS recommended_difficulty,
       'https://game.example/profile?id=' || roster.member_id AS profile_url,
       max(s.rate) FILTER (s.difficulty = 1) AS rate_1,
       max(s.rate) FILTER (s.difficulty = 2) AS rate_2,
       max(s.rate) FILTER (s.difficulty = 3) AS rate_3,
       max(s.rate) FILTER (s.difficulty = 4) AS rate_4,
       max(s.rate) FILTER (s.difficulty = 5) AS rate_5,
       max(s.rate) FILTER (s.difficulty = 6) AS rate_6,
       max(s.rate) FILTER (s.difficulty = 7) AS rate_7,
       max(s.rate) FILTER (s.difficulty = 8) AS rate_8,
       max(s.rate) FILTER (s.difficulty = 9) AS rate_9,
       max(s.rate) FILTER (s.difficulty = 10) AS rate_10
FROM roster
LEFT JOIN successes s USING (faction_id, member_id)
GROUP BY ALL
