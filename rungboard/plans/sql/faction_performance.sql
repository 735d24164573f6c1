-- uses: forecastable_matches
WITH sides AS (
    SELECT faction_a AS faction, rating_a AS own, rating_b AS other, earned_a AS earned
    FROM forecastable_matches
    UNION ALL
    SELECT faction_b, rating_b, rating_a, 1 - earned_a FROM forecastable_matches
)
SELECT faction, count(*) AS sides, avg(own) AS mean_rating, avg(earned) AS mean_actual,
       avg(1 / (1 + pow(10, (other - own) / 1135.77))) AS mean_expected
FROM sides
WHERE faction IS NOT NULL
GROUP BY faction
