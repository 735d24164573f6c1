-- uses: clean_matches
SELECT *, 'a' AS side, player_a AS player, player_b AS opponent, name_a AS name,
       faction_a AS faction, CAST(score_a AS BIGINT) AS won, CAST(score_b AS BIGINT) AS lost
FROM clean_matches
UNION ALL
SELECT *, 'b', player_b, player_a, name_b, faction_b, score_b, score_a FROM clean_matches
