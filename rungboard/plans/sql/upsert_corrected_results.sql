-- uses: clean_matches
WITH reports AS (
    SELECT tournament_id, round_no, player_a, player_b, score_a, score_b
    FROM clean_matches
    QUALIFY row_number() OVER (PARTITION BY tournament_id, round_no, player_a, player_b
                               ORDER BY export_date DESC, row_seq DESC) = 1
)
SELECT n.tournament_id, n.round_no, n.player_a, n.player_b, n.score_a, n.score_b,
       CASE WHEN count(r.player_a) = 0 THEN 'inserted'
            WHEN bool_and(r.score_a = n.score_a AND r.score_b = n.score_b) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM reports AS n
LEFT JOIN results AS r
       ON r.tournament_id = n.tournament_id AND r.round_no IS NOT DISTINCT FROM n.round_no
      AND r.player_a = n.player_a AND r.player_b = n.player_b
GROUP BY ALL
UNION ALL
SELECT r.*, 'kept'
FROM results AS r
ANTI JOIN reports AS n
       ON r.tournament_id = n.tournament_id AND r.round_no IS NOT DISTINCT FROM n.round_no
      AND r.player_a = n.player_a AND r.player_b = n.player_b
