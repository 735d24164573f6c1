-- uses: contested_sides
SELECT player, opponent, count(*) AS matches, count(*) FILTER (won > lost) AS wins,
       count(*) FILTER (won = lost) AS draws, count(*) FILTER (won < lost) AS losses,
       CAST(sum(won) AS BIGINT) AS games_for, CAST(sum(lost) AS BIGINT) AS games_against
FROM contested_sides
WHERE player < opponent
GROUP BY player, opponent
