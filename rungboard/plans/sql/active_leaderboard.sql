-- uses: current_ratings, display_names
SELECT CASE WHEN rating IS NOT NULL THEN CAST(rank() OVER (ORDER BY rating DESC) AS INT) END
           AS rank,
       name, player, coalesce(team, '') AS team, round_even(rating, 1) AS rating
FROM current_ratings
JOIN (SELECT player, max(event_date) AS last_played FROM entries GROUP BY player) USING (player)
LEFT JOIN display_names USING (player)
WHERE last_played >= version - 91
