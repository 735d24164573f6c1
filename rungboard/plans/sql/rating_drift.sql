-- uses: rating_history
WITH steps AS (
    SELECT *, dense_rank() OVER (ORDER BY version) AS step
    FROM rating_history
    WHERE rating IS NOT NULL AND player <> 'bye'
)
SELECT now.version, count(*) AS players, avg(now.rating) AS mean_rating,
       stddev_pop(now.rating) AS stddev_rating, min(now.rating) AS min_rating,
       max(now.rating) AS max_rating, count(*) FILTER (earlier.player IS NULL) AS newcomers,
       count(*) FILTER (earlier.rating <> now.rating) AS moved
FROM steps AS now
LEFT JOIN steps AS earlier ON earlier.player = now.player AND earlier.step = now.step - 1
GROUP BY now.version
