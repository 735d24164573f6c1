-- uses: registered_players
WITH keyed AS (
    SELECT player, name,
           trim(regexp_replace(lower(strip_accents(name)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS key
    FROM registered_players
)
SELECT player, name, min(player) OVER alike AS first_player, count(*) OVER alike AS accounts
FROM keyed
WHERE key <> ''
WINDOW alike AS (PARTITION BY key)
QUALIFY accounts > 1
