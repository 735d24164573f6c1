-- uses: rated_sides
WITH RECURSIVE history AS (
    SELECT DISTINCT (SELECT min(week) - 7 FROM rated_sides) AS version, player,
           CAST(1400 AS DOUBLE) AS rating
    FROM rated_sides
    UNION ALL (
        WITH next AS (
            SELECT min(week) AS week
            FROM rated_sides WHERE week > (SELECT max(version) FROM history)
        ),
        gains AS (
            SELECT s.player,
                   sum(40 * margin * (actual - 1 / (1 + pow(10, (o.rating - p.rating) / 1135.77))))
                       AS gain
            FROM rated_sides AS s JOIN next USING (week)
            JOIN history AS p ON p.player = s.player JOIN history AS o ON o.player = s.opponent
            GROUP BY s.player
        )
        SELECT (SELECT week FROM next) AS week, player, rating + coalesce(gain, 0)
        FROM history LEFT JOIN gains USING (player)
        WHERE (SELECT week FROM next) IS NOT NULL
    )
)
SELECT * FROM history
