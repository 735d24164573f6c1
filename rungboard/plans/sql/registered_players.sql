SELECT * FROM players QUALIFY row_number() OVER (PARTITION BY player ORDER BY row_seq) = 1
