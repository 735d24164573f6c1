SELECT DISTINCT DATE '2024-08-01' AS version, player, CAST(1400 AS DOUBLE) AS rating
FROM players
WHERE player <> 'bye'
