-- uses: current_ratings, listed_stores
WITH homes AS (
    SELECT player, city
    FROM (SELECT DISTINCT * FROM entries) JOIN listed_stores USING (store)
    WHERE city IS NOT NULL
    GROUP BY player, city
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, city) = 1
)
SELECT city, CAST(rank() OVER (PARTITION BY city ORDER BY rating DESC) AS INT) AS rank, player,
       rating
FROM current_ratings JOIN homes USING (player)
WHERE player <> 'bye' AND rating IS NOT NULL
QUALIFY rank <= 10
