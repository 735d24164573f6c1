-- uses: clean_sides
SELECT DISTINCT ON (player) player, name FROM clean_sides ORDER BY player, row_seq, side
