-- uses: first_reported_sides, stored_games
WITH added AS (
    SELECT export_date, player, CAST(sum(games) AS BIGINT) AS games_added
    FROM first_reported_sides
    GROUP BY ALL
),
counted AS (
    SELECT export_date, player,
           CAST(coalesce(games, 0) - games_added
                + sum(games_added) OVER (PARTITION BY player ORDER BY export_date) AS BIGINT)
               AS games_before,
           games_added
    FROM added LEFT JOIN stored_games USING (player)
)
SELECT *, CASE WHEN games_before < 40 THEN 40 ELSE 20 END AS k_factor FROM counted
