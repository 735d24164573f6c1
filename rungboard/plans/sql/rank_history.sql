-- uses: rating_history
WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY version) AS step,
           CASE WHEN rating IS NOT NULL
                THEN CAST(rank() OVER (PARTITION BY version ORDER BY rating DESC) AS INT) END
                AS rank
    FROM rating_history
)
SELECT now.version, now.player, now.rating, now.rank, earlier.rank - now.rank AS places_gained
FROM ranked AS now
LEFT JOIN ranked AS earlier ON earlier.player = now.player AND earlier.step = now.step - 1
