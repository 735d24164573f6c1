-- uses: upsert_corrected_results
WITH RECURSIVE dated AS (
    SELECT *, regexp_extract(tournament_id, '[0-9]+') AS run,
           CAST(date_trunc('week', try_strptime(
               CASE WHEN length(run) = 8 AND run NOT LIKE '0000%' THEN run
                    WHEN length(run) = 6 THEN '20' || run END, '%Y%m%d')) AS DATE) AS week,
           CAST(score_a AS BIGINT) - score_b AS lead,
           CAST(CASE WHEN abs(lead) = 1 AND score_a > 0 AND score_b > 0 THEN 0.75 ELSE 1 END
                AS DOUBLE) AS margin
    FROM upsert_corrected_results
),
sides AS (
    SELECT *, dense_rank() OVER (ORDER BY week) AS step, (sign(lead) + 1) / 2 AS actual
    FROM (SELECT week, player_a AS player, player_b AS opponent, lead, margin FROM dated
          UNION ALL
          SELECT week, player_b, player_a, -lead, margin FROM dated WHERE player_a <> player_b)
    WHERE week IS NOT NULL
),
history AS (
    SELECT 0 AS step, player, CAST(1400 AS DOUBLE) AS rating, count(*) AS matches,
           max(week) AS last_week
    FROM sides
    GROUP BY player
    UNION ALL (
        WITH gains AS (
            SELECT s.player,
                   sum(40 * margin * (actual - 1 / (1 + pow(10, (o.rating - p.rating) / 1135.77))))
                       AS gain
            FROM sides AS s
            JOIN history AS p ON p.player = s.player AND p.step + 1 = s.step
            JOIN history AS o ON o.player = s.opponent
            GROUP BY s.player
        )
        SELECT step + 1, player, rating + coalesce(gain, 0), matches, last_week
        FROM history LEFT JOIN gains USING (player)
        WHERE step < (SELECT max(step) FROM sides)
    )
)
SELECT player, rating, matches, last_week FROM history WHERE step = (SELECT max(step) FROM sides)
