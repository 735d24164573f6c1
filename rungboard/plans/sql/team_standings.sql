-- uses: current_ratings, registered_players
WITH members AS (
    SELECT lower(trim(team, ' ')) AS team, player, rating
    FROM registered_players JOIN current_ratings USING (player)
)
SELECT team, count(*) AS members, avg(rating) AS mean_rating,
       first(player ORDER BY rating DESC, player) AS best_player,
       CAST(rank() OVER (ORDER BY round(avg(rating), 6) DESC) AS INT) AS rank
FROM members
WHERE team <> '' AND rating IS NOT NULL
GROUP BY team
