SELECT version, player, rating
FROM ratings
QUALIFY row_number() OVER (PARTITION BY version, player ORDER BY row_seq) = 1
