WITH closings AS (
    SELECT id AS faction_id, date_trunc('week', server_timestamp)::DATE AS week_start, name, respect
    FROM faction_basic
    WHERE respect != 0
    QUALIFY row_number() OVER (PARTITION BY id, week_start ORDER BY server_timestamp DESC, respect DESC, name DESC) = 1
), gains AS (
    SELECT this.*, this.respect - before.respect AS respect_gain
    FROM closings this
    LEFT JOIN closings before ON before.faction_id = this.faction_id AND before.week_start = this.week_start - 7
)
SELECT *, if(respect_gain IS NULL, NULL,
             rank() OVER (PARTITION BY week_start ORDER BY respect_gain DESC NULLS LAST)) AS gain_rank
FROM gains
