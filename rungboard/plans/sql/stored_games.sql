WITH sides AS (
    SELECT unnest([player_a, player_b]) AS player, CAST(score_a AS BIGINT) + score_b AS games
    FROM results
)
SELECT player, CAST(sum(CASE WHEN games = 0 THEN 1 ELSE games END) AS BIGINT) AS games
FROM sides
GROUP BY player
