-- uses: batch_sides, stored_games, newest_ratings
WITH opened AS (
    SELECT s.*, coalesce(p.rating, 1400) AS rating, coalesce(o.rating, 1400) AS opponent_rating,
           CASE WHEN coalesce(g.games, 0) < 40 THEN 40 ELSE 20 END AS k_factor
    FROM batch_sides AS s
    LEFT JOIN newest_ratings AS p ON p.player = s.player
    LEFT JOIN newest_ratings AS o ON o.player = s.opponent
    LEFT JOIN stored_games AS g ON g.player = s.player
    WHERE margin > 0
)
SELECT row_seq, side, player, opponent, rating, opponent_rating,
       1 / (1 + pow(10, (opponent_rating - rating) / 1135.77)) AS expected,
       actual, margin, k_factor, (actual - expected) * k_factor * margin AS delta
FROM opened
