-- uses: match_rating_changes, newest_ratings, next_run_date
WITH rated AS (
    SELECT player, any_value(rating) + sum(delta) AS rating
    FROM match_rating_changes GROUP BY player
)
SELECT (SELECT run_date FROM next_run_date) AS version, player,
       coalesce(rated.rating, newest_ratings.rating) AS rating
FROM rated FULL JOIN newest_ratings USING (player)
