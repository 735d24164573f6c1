-- uses: league_matches
WITH marked AS (
    SELECT *, player_a <> player_b AND 'bye' NOT IN (player_a, player_b) AS contested,
           (sign(CAST(score_a AS BIGINT) - score_b) + 1) / 2 AS earned_a
    FROM league_matches
)
SELECT *, player_a AS player, faction_a AS faction, faction_b AS opponent_faction,
       earned_a AS earned
FROM marked
UNION ALL
SELECT *, player_b, faction_b, faction_a, 1 - earned_a FROM marked
