-- uses: listed_stores
WITH entered AS (SELECT DISTINCT * FROM entries)
SELECT r.*, a.faction AS faction_a, b.faction AS faction_b, b.event_date, b.store, b.status,
       s.region, s.city
FROM (SELECT DISTINCT * FROM results) AS r
JOIN entered AS b ON b.tournament_id IS NOT DISTINCT FROM r.tournament_id AND b.player = r.player_b
LEFT JOIN entered AS a
       ON a.tournament_id IS NOT DISTINCT FROM r.tournament_id AND a.player = r.player_a
LEFT JOIN listed_stores AS s ON s.store IS NOT DISTINCT FROM b.store
WHERE contains(b.game, 'Liga')
