WITH balances AS (
    SELECT faction_id, server_timestamp, max(money) AS money FROM faction_currency GROUP BY ALL
), compared AS (
    SELECT *, quantile_disc(money, 0.5) OVER before AS baseline
    FROM balances
    WINDOW before AS (PARTITION BY faction_id ORDER BY server_timestamp ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER before >= 5
)
SELECT *, if(money > baseline, 'jump', 'drop') AS direction
FROM compared
WHERE 10 * abs(money::HUGEINT - baseline) > 3 * abs(baseline::HUGEINT)
