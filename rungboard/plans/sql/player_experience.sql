-- uses: batch_sides, stored_games
SELECT DISTINCT player, coalesce(g.games, 0) AS games, coalesce(g.games, 0) < 40 AS provisional,
       CASE WHEN provisional THEN 40 ELSE 20 END AS k_factor
FROM batch_sides LEFT JOIN stored_games AS g USING (player)
