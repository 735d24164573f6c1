-- uses: listed_stores
SELECT CASE grouping(region, city, e.store)
            WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'all' END AS level,
       region, city, e.store, count(*) AS attendance, count(DISTINCT tournament_id) AS tournaments,
       count(DISTINCT player) AS players
FROM (SELECT DISTINCT * FROM entries WHERE player <> 'bye') AS e
LEFT JOIN listed_stores AS s ON s.store IS NOT DISTINCT FROM e.store
GROUP BY ROLLUP (region, city, e.store)
HAVING attendance > 0
