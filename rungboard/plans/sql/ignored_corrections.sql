-- uses: clean_matches
SELECT c.row_seq, c.export_date, c.tournament_id, c.round_no, c.player_a, c.player_b,
       c.score_a, c.score_b,
       CASE WHEN count(r.player_a) > 0 THEN 'changed_score' ELSE 'new_match' END AS kind
FROM clean_matches AS c
LEFT JOIN results AS r
       ON r.tournament_id = c.tournament_id AND r.round_no IS NOT DISTINCT FROM c.round_no
      AND r.player_a = c.player_a AND r.player_b = c.player_b
WHERE c.tournament_id IN (SELECT tournament_id FROM entries)
GROUP BY ALL
HAVING count(*) FILTER (r.score_a = c.score_a AND r.score_b = c.score_b) = 0
