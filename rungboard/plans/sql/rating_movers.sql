-- uses: rating_history
WITH steps AS (SELECT *, dense_rank() OVER (ORDER BY version) AS step FROM rating_history),
moves AS (
    SELECT now.version, now.player, now.rating, now.rating - earlier.rating AS delta,
           CASE WHEN delta > 0 THEN 'up' ELSE 'down' END AS direction
    FROM steps AS now
    JOIN steps AS earlier ON earlier.player = now.player AND earlier.step = now.step - 1
    WHERE now.player <> 'bye' AND delta <> 0
)
SELECT version, direction,
       CAST(row_number() OVER (PARTITION BY version, direction ORDER BY abs(delta) DESC, player)
            AS INT) AS position,
       player, rating, delta
FROM moves
QUALIFY position <= 10
