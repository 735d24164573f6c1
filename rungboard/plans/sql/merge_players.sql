-- uses: batch_sides, registered_players
SELECT player, name, team, false AS is_new FROM registered_players
UNION ALL
SELECT player, name, NULL, true
FROM batch_sides ANTI JOIN players USING (player)
QUALIFY row_number() OVER (PARTITION BY player ORDER BY row_seq, side) = 1
