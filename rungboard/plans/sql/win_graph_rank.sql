-- uses: contested_sides
WITH RECURSIVE nodes AS (
    SELECT player, count(*) FILTER (won < lost) AS losses, count(*) OVER () AS n
    FROM contested_sides
    GROUP BY player
),
scores AS (
    SELECT 0 AS step, player, losses, n, 1 / n AS score FROM nodes
    UNION ALL (
        WITH received AS (
            SELECT opponent AS player, sum(score / losses) AS inflow
            FROM scores JOIN contested_sides USING (player)
            WHERE won < lost
            GROUP BY opponent
        )
        SELECT step + 1, player, losses, n,
               0.15 / n + 0.85 * (coalesce(inflow, 0)
                   + (SELECT coalesce(sum(score), 0) FROM scores WHERE losses = 0) / n)
        FROM scores LEFT JOIN received USING (player)
        WHERE step < 20
    )
)
SELECT player, score FROM scores WHERE step = 20
