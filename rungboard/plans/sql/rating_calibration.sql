-- uses: forecastable_matches
WITH favourites AS (
    SELECT abs(rating_a - rating_b) AS gap, 1 / (1 + pow(10, -gap / 1135.77)) AS expected,
           CASE WHEN rating_a >= rating_b THEN earned_a ELSE 1 - earned_a END AS actual
    FROM forecastable_matches
)
SELECT CAST(50 * floor(gap / 50) AS BIGINT) AS gap_from, count(*) AS matches,
       avg(expected) AS mean_expected, avg(actual) AS mean_actual,
       avg(pow(actual - expected, 2)) AS mean_squared_error
FROM favourites
GROUP BY gap_from
