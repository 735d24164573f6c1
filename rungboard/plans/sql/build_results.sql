-- uses: clean_matches
SELECT tournament_id, round_no, player_a, player_b, score_a, score_b FROM clean_matches
