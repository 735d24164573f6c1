WITH matches AS (
    SELECT DISTINCT *, (sign(CAST(score_a AS BIGINT) - score_b) + 1) / 2 AS earned_a
    FROM results
    WHERE tournament_id IS NOT NULL AND player_a <> player_b
),
sides AS (
    SELECT tournament_id, player_a AS player, player_b AS opponent, earned_a AS earned FROM matches
    UNION ALL
    SELECT tournament_id, player_b, player_a, 1 - earned_a FROM matches
),
faced AS (
    SELECT *, CASE WHEN opponent = 'bye' THEN 0
                   ELSE sum(1 - earned) OVER (PARTITION BY tournament_id, opponent) END AS strength
    FROM sides
)
SELECT tournament_id, player, count(*) AS matches, sum(earned) AS points,
       sum(strength) AS opponent_points,
       CAST(rank() OVER (PARTITION BY tournament_id ORDER BY points DESC, opponent_points DESC)
            AS INT) AS rank
FROM faced
WHERE player <> 'bye'
GROUP BY tournament_id, player
