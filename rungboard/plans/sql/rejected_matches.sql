-- uses: clean_matches
SELECT row_seq, export_date, tournament_id, store,
       CASE WHEN player_a IS NULL OR player_b IS NULL THEN 'missing_player'
            WHEN score_a IS NULL OR score_b IS NULL THEN 'missing_score'
            WHEN status IS DISTINCT FROM 'Reportado' THEN 'not_reported'
            WHEN game IS NULL OR game = 'Lanzamiento' THEN 'excluded_game'
            ELSE 'bad_date' END AS reason
FROM raw_matches ANTI JOIN clean_matches USING (row_seq)
