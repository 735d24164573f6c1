-- uses: league_sides
WITH grid AS (
    SELECT city, list(faction) AS played,
           unnest((SELECT list(DISTINCT faction) FROM league_sides)) AS listed
    FROM league_sides
    GROUP BY city
)
SELECT city, listed AS faction,
       len(list_filter(played, lambda one: one IS NOT DISTINCT FROM listed)) / len(played) AS pct
FROM grid
