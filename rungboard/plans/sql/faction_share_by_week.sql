-- uses: league_sides
WITH counted AS (
    SELECT CAST(date_trunc('week', event_date) AS DATE) AS week, faction
    FROM league_sides
    WHERE event_date IS NOT NULL AND faction IS NOT NULL AND player <> 'bye'
),
grid AS (
    SELECT week, list(faction) AS played,
           unnest((SELECT list(DISTINCT faction) FROM counted)) AS listed
    FROM counted
    GROUP BY week
),
shares AS (
    SELECT week, listed AS faction, len(list_filter(played, lambda one: one = listed)) AS sides,
           sides / len(played) AS pct
    FROM grid
)
SELECT *, lag(pct) OVER (PARTITION BY faction ORDER BY week) AS previous_pct FROM shares
