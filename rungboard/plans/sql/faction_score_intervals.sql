-- uses: league_sides
WITH tournaments AS (
    SELECT faction, count(*) AS n, sum(earned) AS total,
           sum(sum(earned)) OVER same_faction / sum(count(*)) OVER same_faction AS rate
    FROM league_sides
    WHERE contested AND faction IS NOT NULL AND tournament_id IS NOT NULL
    GROUP BY faction, tournament_id
    WINDOW same_faction AS (PARTITION BY faction)
),
spread AS (
    SELECT faction, CAST(sum(n) AS BIGINT) AS sides, count(*) AS tournaments,
           any_value(rate) AS score_rate,
           1.959963984540054 * sqrt(sum(pow(total - rate * n, 2))) / sides AS margin
    FROM tournaments
    GROUP BY faction
)
SELECT faction, sides, tournaments, score_rate,
       CASE WHEN tournaments >= 30 THEN score_rate - margin END AS low,
       CASE WHEN tournaments >= 30 THEN score_rate + margin END AS high
FROM spread
