SELECT 'ratings' AS table_name, version, count(*) AS row_count,
       count(DISTINCT (player, rating)) AS distinct_rows
FROM ratings
GROUP BY version
UNION ALL
SELECT 'players', NULL, count(*), count(DISTINCT (player, name, team)) FROM players
UNION ALL
SELECT 'entries', NULL, count(*), count(DISTINCT entries) FROM entries
UNION ALL
SELECT 'results', NULL, count(*), count(DISTINCT results) FROM results
UNION ALL
SELECT 'ledger', NULL, count(*), count(DISTINCT ledger) FROM ledger
UNION ALL
SELECT 'stores', NULL, count(*), count(DISTINCT listed)
FROM (SELECT * EXCLUDE (row_seq) FROM stores) AS listed
