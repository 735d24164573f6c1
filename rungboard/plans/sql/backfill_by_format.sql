-- uses: rated_sides
WITH RECURSIVE sides AS (
    SELECT *, dense_rank() OVER (ORDER BY week) AS step,
           dense_rank() OVER (ORDER BY format) AS ladder
    FROM rated_sides
    WHERE margin > 0
),
history AS (
    SELECT 0 AS step, ladder, format, player, CAST(1400 AS DOUBLE) AS rating, count(*) AS matches
    FROM sides
    GROUP BY ladder, format, player
    UNION ALL (
        WITH gains AS (
            SELECT s.ladder, s.player,
                   sum(40 * margin * (actual - 1 / (1 + pow(10, (o.rating - p.rating) / 1135.77))))
                       AS gain
            FROM sides AS s
            JOIN history AS p ON p.ladder = s.ladder AND p.player = s.player AND p.step + 1 = s.step
            JOIN history AS o ON o.ladder = s.ladder AND o.player = s.opponent
            GROUP BY s.ladder, s.player
        )
        SELECT step + 1, ladder, format, player, rating + coalesce(gain, 0), matches
        FROM history LEFT JOIN gains USING (ladder, player)
        WHERE step < (SELECT max(step) FROM sides)
    )
)
SELECT format, player, rating, matches FROM history WHERE step = (SELECT max(step) FROM sides)
