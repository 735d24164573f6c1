-- uses: clean_sides
SELECT week,
       CAST(row_number() OVER (ORDER BY week) AS INT) AS week_index,
       CAST(count(*) OVER () AS INT) AS week_count,
       count(DISTINCT player) AS players,
       count(DISTINCT tournament_id) AS tournaments,
       count(*) FILTER (side = 'a') AS matches
FROM clean_sides
GROUP BY week
