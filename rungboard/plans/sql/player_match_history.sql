WITH matches AS (SELECT *, count(*) AS copies FROM results GROUP BY ALL),
sides AS (
    SELECT tournament_id, round_no, 'a' AS side, player_a AS player, player_b AS opponent,
           score_a AS games_for, score_b AS games_against, copies
    FROM matches
    UNION ALL
    SELECT tournament_id, round_no, 'b', player_b, player_a, score_b, score_a, copies
    FROM matches WHERE player_a <> player_b
)
SELECT s.* EXCLUDE (copies),
       CASE WHEN games_for > games_against THEN 'win'
            WHEN games_for = games_against THEN 'draw' ELSE 'lose' END AS outcome,
       copies, e.event_date, e.faction
FROM sides AS s
LEFT JOIN (SELECT DISTINCT * FROM entries) AS e
       ON e.tournament_id IS NOT DISTINCT FROM s.tournament_id AND e.player = s.player
