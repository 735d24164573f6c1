-- uses: clean_sides, registered_players
SELECT s.player, s.name, count(*) AS uses, min(s.row_seq) AS first_row_seq,
       coalesce(bool_or(s.name = p.name), false) AS is_registered
FROM clean_sides AS s LEFT JOIN registered_players AS p USING (player)
WHERE s.name IS NOT NULL
GROUP BY s.player, s.name
QUALIFY count(*) OVER (PARTITION BY s.player) > 1
