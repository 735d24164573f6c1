WITH matches AS (
    SELECT DISTINCT * FROM results WHERE player_a <> player_b AND 'bye' NOT IN (player_a, player_b)
)
SELECT player_a AS player, player_b AS opponent, score_a AS won, score_b AS lost FROM matches
UNION ALL
SELECT player_b, player_a, score_b, score_a FROM matches
