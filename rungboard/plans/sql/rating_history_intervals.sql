-- uses: rating_history
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY version)
              - row_number() OVER (PARTITION BY player, rating ORDER BY version) AS run
    FROM rating_history
)
SELECT player, min(version) AS valid_from,
       lead(min(version)) OVER (PARTITION BY player ORDER BY min(version)) AS valid_to,
       rating, count(*) AS versions
FROM runs
GROUP BY player, rating, run
