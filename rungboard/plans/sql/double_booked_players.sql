-- uses: clean_sides
SELECT tournament_id, round_no, player,
       count(DISTINCT opponent) AS opponents, min(row_seq) AS first_row_seq
FROM clean_sides
WHERE round_no IS NOT NULL AND player <> 'bye'
GROUP BY ALL
HAVING opponents > 1
