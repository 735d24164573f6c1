WITH newest AS (SELECT * FROM ratings WHERE version = (SELECT max(version) FROM ratings))
SELECT 'side_without_entry' AS problem, tournament_id, player
FROM (SELECT tournament_id, unnest([player_a, player_b]) AS player FROM results
      EXCEPT SELECT tournament_id, player FROM entries)
WHERE player <> 'bye'
UNION ALL
SELECT 'no_results', tournament_id, NULL
FROM (SELECT tournament_id FROM entries EXCEPT SELECT tournament_id FROM results)
UNION ALL
SELECT 'not_in_ledger', tournament_id, NULL
FROM (SELECT tournament_id FROM entries EXCEPT SELECT tournament_id FROM ledger)
UNION ALL
SELECT 'ledger_only', tournament_id, NULL
FROM (SELECT tournament_id FROM ledger EXCEPT SELECT tournament_id FROM entries)
UNION ALL
SELECT 'not_registered', NULL, player
FROM (SELECT player FROM entries EXCEPT SELECT player FROM players)
UNION ALL
SELECT 'never_rated', NULL, player
FROM (SELECT player FROM entries EXCEPT SELECT player FROM ratings)
UNION ALL
SELECT 'dropped_from_version', NULL, player
FROM (SELECT player FROM ratings EXCEPT SELECT player FROM newest)
UNION ALL
SELECT DISTINCT 'null_rating', NULL, player FROM newest WHERE rating IS NULL
