SELECT player, rating
FROM ratings
QUALIFY row_number() OVER (PARTITION BY player ORDER BY version DESC, row_seq) = 1
