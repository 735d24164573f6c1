-- uses: attendance
WITH mondays AS (
    SELECT generate_series(date_trunc('week', min(event_date)), date_trunc('week', max(event_date)),
                           INTERVAL 7 DAY) AS weeks
    FROM attendance
),
ages AS (
    SELECT player, week, week + 6 - event_date AS age
    FROM (SELECT *, CAST(unnest((SELECT weeks FROM mondays)) AS DATE) AS week
          FROM (SELECT player, event_date FROM attendance))
),
standing AS (
    SELECT week, bool_or(age BETWEEN 0 AND 6) AS plays, max(age) BETWEEN 0 AND 6 AS is_new,
           bool_or(age BETWEEN 0 AND 91) AS is_active, bool_or(age BETWEEN 7 AND 98) AS was_active
    FROM ages
    GROUP BY week, player
)
SELECT week, count(*) FILTER (plays) AS playing, count(*) FILTER (is_new) AS newcomers,
       count(*) FILTER (is_active) AS active,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM standing
GROUP BY week
