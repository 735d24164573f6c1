SELECT 'entries' AS table_name,
       row_number() OVER (ORDER BY event_date DESC, tournament_id, tournament_name, week, store,
                                   status, game, format, player, faction) AS position,
       tournament_id, player, event_date AS row_date, CAST(NULL AS DOUBLE) AS rating
FROM entries
UNION ALL
SELECT 'players', row_number() OVER (ORDER BY name, player, team), NULL, player, NULL, NULL
FROM players
UNION ALL
SELECT 'results',
       row_number() OVER (ORDER BY tournament_id, round_no, player_a, player_b, score_a, score_b),
       tournament_id, player_a, NULL, NULL
FROM results
UNION ALL
SELECT 'ratings', row_number() OVER (ORDER BY version DESC, rating DESC, player),
       NULL, player, version, rating
FROM ratings
UNION ALL
SELECT 'ledger', row_number() OVER (ORDER BY computed_on DESC, tournament_id),
       tournament_id, NULL, computed_on, NULL
FROM ledger
