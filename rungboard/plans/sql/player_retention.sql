-- uses: attendance
WITH months AS (
    SELECT DISTINCT player, CAST(date_trunc('month', event_date) AS DATE) AS played_in,
           min(played_in) OVER (PARTITION BY player) AS cohort
    FROM attendance
),
grid AS (
    SELECT cohort, count(DISTINCT player) AS cohort_players,
           unnest(generate_series(date_diff('month', cohort, (SELECT max(played_in) FROM months))))
               AS since
    FROM months
    GROUP BY cohort
)
SELECT grid.cohort, CAST(since AS INT) AS months_since, cohort_players, count(player) AS playing,
       playing / cohort_players AS retention
FROM grid
LEFT JOIN months ON months.cohort = grid.cohort
      AND date_diff('month', months.cohort, played_in) = since
GROUP BY grid.cohort, since, cohort_players
