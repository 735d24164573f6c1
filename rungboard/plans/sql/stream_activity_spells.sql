-- uses: attendance
WITH gaps AS (
    SELECT player, event_date,
           event_date - lag(event_date) OVER (PARTITION BY player ORDER BY event_date) AS gap
    FROM attendance
)
SELECT player, min(event_date) AS first_played, max(event_date) AS last_played,
       count(*) AS tournaments
FROM (SELECT *, count(*) FILTER (gap > 91) OVER (PARTITION BY player ORDER BY event_date) AS spell
      FROM gaps)
GROUP BY player, spell
