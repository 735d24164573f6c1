-- uses: clean_sides
SELECT tournament_id, tournament_name, event_date, week, store, status, game, format, player,
       faction
FROM clean_sides
QUALIFY row_number() OVER (PARTITION BY tournament_id, player ORDER BY row_seq, side) = 1
