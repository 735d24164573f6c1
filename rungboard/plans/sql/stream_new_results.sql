-- uses: first_reported_sides
SELECT row_seq, export_date, tournament_id, round_no, player_a, player_b, score_a, score_b
FROM first_reported_sides
WHERE side = 'a'
