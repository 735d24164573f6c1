-- uses: rated_sides
WITH RECURSIVE sides AS (
    SELECT *, dense_rank() OVER (ORDER BY week) AS step FROM rated_sides WHERE margin > 0
),
settings AS (
    SELECT setting, [20, 40, 60][setting // 4 + 1] AS k_factor,
           CAST([400, 1135.77][setting // 2 % 2 + 1] AS DOUBLE) AS scale,
           CAST([0.75, 1][setting % 2 + 1] AS DOUBLE) AS close_margin
    FROM range(12) AS numbers (setting)
),
history AS (
    SELECT DISTINCT 0 AS step, unnest(range(12)) AS setting, player, CAST(1400 AS DOUBLE) AS rating
    FROM sides
    UNION ALL (
        WITH gains AS (
            SELECT p.setting, s.player,
                   sum(k_factor * CASE WHEN margin < 1 THEN close_margin ELSE 1 END
                       * (actual - 1 / (1 + pow(10, (o.rating - p.rating) / scale)))) AS gain
            FROM sides AS s
            JOIN history AS p ON p.player = s.player AND p.step + 1 = s.step
            JOIN history AS o ON o.player = s.opponent AND o.setting = p.setting
            JOIN settings ON settings.setting = p.setting
            GROUP BY p.setting, s.player
        )
        SELECT step + 1, setting, player, rating + coalesce(gain, 0)
        FROM history LEFT JOIN gains USING (setting, player)
        WHERE step < (SELECT max(step) FROM sides)
    )
),
errors AS (
    SELECT p.setting, actual - 1 / (1 + pow(10, (o.rating - p.rating) / scale)) AS error
    FROM sides AS s
    JOIN history AS p ON p.player = s.player AND p.step + 1 = s.step
    JOIN history AS o ON o.player = s.opponent AND o.setting = p.setting AND o.step = p.step
    JOIN settings ON settings.setting = p.setting
    WHERE side = 'a' AND s.player <> s.opponent AND 'bye' NOT IN (s.player, s.opponent)
)
SELECT k_factor, scale, close_margin, count(error) AS matches,
       avg(error * error) AS mean_squared_error
FROM settings LEFT JOIN errors USING (setting)
GROUP BY ALL
