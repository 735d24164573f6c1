-- uses: current_ratings, newest_ratings
WITH pending AS (
    SELECT e.* FROM entries AS e
    ANTI JOIN ledger AS l ON l.tournament_id IS NOT DISTINCT FROM e.tournament_id
),
played AS (
    SELECT r.* FROM results AS r
    SEMI JOIN pending AS p ON p.tournament_id IS NOT DISTINCT FROM r.tournament_id
),
sides AS (
    SELECT player_a AS player, player_b AS opponent, CAST(score_a AS BIGINT) AS won, score_b AS lost
    FROM played
    UNION ALL
    SELECT player_b, player_a, score_b, score_a FROM played WHERE player_a <> player_b
),
gains AS (
    SELECT s.player,
           sum(40 * CASE WHEN abs(won - lost) = 1 AND won > 0 AND lost > 0 THEN 0.75 ELSE 1 END
               * ((sign(won - lost) + 1) / 2 - 1 / (1 + pow(10,
                   (coalesce(o.rating, 1400) - coalesce(p.rating, 1400)) / 1135.77)))) AS gain
    FROM sides AS s
    LEFT JOIN current_ratings AS p ON p.player = s.player
    LEFT JOIN current_ratings AS o ON o.player = s.opponent
    WHERE opponent <> 'bye'
    GROUP BY s.player
),
rated AS (
    SELECT player, coalesce(rating, 1400) + coalesce(gain, 0) AS rating
    FROM (SELECT DISTINCT player FROM pending)
    LEFT JOIN current_ratings USING (player) LEFT JOIN gains USING (player)
)
SELECT (SELECT max(version) + 14 FROM ratings) AS version, player,
       coalesce(rated.rating, newest_ratings.rating) AS rating
FROM rated FULL JOIN newest_ratings USING (player)
