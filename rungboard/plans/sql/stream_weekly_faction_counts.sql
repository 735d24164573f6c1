-- uses: clean_sides
SELECT week, faction, count(*) AS sides, count(*) FILTER (won > lost) AS wins,
       count(*) FILTER (won = lost) AS draws
FROM (SELECT DISTINCT week, tournament_id, round_no, player_a, player_b, faction_a, faction_b,
             side, faction, won, lost
      FROM clean_sides)
WHERE player_a <> player_b AND 'bye' NOT IN (player_a, player_b)
GROUP BY week, faction
