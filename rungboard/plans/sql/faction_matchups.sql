-- uses: league_sides
SELECT faction, opponent_faction, count(*) FILTER (earned = 1) AS wins,
       count(*) FILTER (earned = 0.5) AS draws, count(*) FILTER (earned = 0) AS losses,
       avg(earned) AS score_rate
FROM league_sides
WHERE contested AND faction IS NOT NULL AND opponent_faction IS NOT NULL
GROUP BY faction, opponent_faction
