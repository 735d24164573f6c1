-- uses: clean_matches
SELECT DISTINCT tournament_id, week + 7 AS computed_on FROM clean_matches
