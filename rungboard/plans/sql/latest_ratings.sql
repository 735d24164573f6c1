SELECT row_seq, player, version, rating,
       row_number() OVER (PARTITION BY player ORDER BY version DESC, row_seq) = 1 AS chosen,
       version = max(version) OVER () AS is_current,
       CAST(strftime(version, '%Y%m%d') AS INT) AS version_stamp
FROM ratings
QUALIFY version = max(version) OVER (PARTITION BY player)
