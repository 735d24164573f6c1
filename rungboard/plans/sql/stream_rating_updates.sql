-- uses: batch_sides, stored_games, newest_ratings
WITH RECURSIVE exports AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS step
    FROM raw_matches
    WHERE export_date > ALL (SELECT DISTINCT version FROM ratings)
    GROUP BY export_date
),
sides AS (
    SELECT * FROM batch_sides JOIN exports USING (export_date)
    QUALIFY step = min(step) OVER (PARTITION BY tournament_id)
),
factors AS (
    SELECT player, step,
           CASE WHEN coalesce(any_value(g.games), 0) - sum(s.games)
                     + sum(sum(s.games)) OVER (PARTITION BY player ORDER BY step) < 40
                THEN 40 ELSE 20 END AS k
    FROM sides AS s LEFT JOIN stored_games AS g USING (player)
    GROUP BY player, step
),
history AS (
    SELECT 0 AS step, player, rating
    FROM newest_ratings FULL JOIN (SELECT DISTINCT player FROM sides)
         USING (player)
    UNION ALL (
        WITH gains AS (
            SELECT s.player, sum(k * margin * (actual - 1 / (1 + pow(10,
                       (coalesce(o.rating, 1400) - coalesce(p.rating, 1400)) / 1135.77)))) AS gain
            FROM sides AS s JOIN factors USING (player, step)
            JOIN history AS p ON p.player = s.player AND p.step + 1 = s.step
            JOIN history AS o ON o.player = s.opponent
            GROUP BY s.player
        )
        SELECT step + 1, player, coalesce(coalesce(rating, 1400) + gain, rating)
        FROM history LEFT JOIN gains USING (player)
        WHERE step < (SELECT max(step) FROM exports)
    )
)
SELECT export_date AS version, player, rating
FROM history JOIN exports USING (step)
WHERE rating IS NOT NULL OR player IN (SELECT player FROM ratings)
