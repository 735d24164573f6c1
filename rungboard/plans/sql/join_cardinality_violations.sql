-- uses: clean_sides
WITH versions AS (SELECT player, version, count(*) AS copies FROM ratings GROUP BY ALL),
looked_up AS (
    SELECT 'entry' AS lookup, e.tournament_id, e.player, CAST(NULL AS VARCHAR) AS store,
           CAST(NULL AS DATE) AS version, count(*) AS copies
    FROM entries AS e
    SEMI JOIN (SELECT tournament_id, unnest([player_a, player_b]) AS player FROM results) AS s
           ON s.tournament_id IS NOT DISTINCT FROM e.tournament_id AND s.player = e.player
    GROUP BY e.tournament_id, e.player
    UNION ALL
    SELECT 'store', NULL, NULL, s.store, NULL, count(*)
    FROM stores AS s SEMI JOIN entries AS e ON e.store IS NOT DISTINCT FROM s.store
    GROUP BY s.store
    UNION ALL
    SELECT 'player', NULL, player, NULL, NULL, count(*)
    FROM players SEMI JOIN ratings USING (player)
    GROUP BY player
    UNION ALL
    SELECT 'newest_rating', NULL, player, NULL, max(version), arg_max(copies, version)
    FROM versions SEMI JOIN clean_sides USING (player)
    GROUP BY player
    UNION ALL
    SELECT DISTINCT 'rating_as_of', NULL, v.player, NULL, v.version, v.copies
    FROM entries AS e ASOF JOIN versions AS v ON v.player = e.player AND e.event_date >= v.version
    WHERE e.event_date IS NOT NULL
)
SELECT * FROM looked_up WHERE copies > 1
