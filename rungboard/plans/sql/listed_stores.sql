SELECT store, region, city
FROM stores
QUALIFY row_number() OVER (PARTITION BY store ORDER BY row_seq) = 1
