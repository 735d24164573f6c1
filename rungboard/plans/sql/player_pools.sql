-- uses: contested_sides
WITH RECURSIVE linked AS (
    SELECT player, player AS pool FROM contested_sides GROUP BY player HAVING player < min(opponent)
    UNION
    SELECT opponent, pool FROM linked JOIN contested_sides USING (player) WHERE pool < opponent
)
SELECT player, min(pool) AS pool, count(*) OVER (PARTITION BY min(pool)) AS pool_size
FROM linked
GROUP BY player
