-- uses: league_matches, rating_history
WITH reliable AS (SELECT * FROM rating_history WHERE month(version) >= 8),
found AS (
    SELECT asked.player, asked.event_date, coalesce(earlier.rating, later.rating) AS rating
    FROM (SELECT DISTINCT unnest([player_a, player_b]) AS player, event_date
          FROM league_matches WHERE event_date IS NOT NULL) AS asked
    ASOF LEFT JOIN reliable AS earlier
           ON earlier.player = asked.player AND asked.event_date >= earlier.version
    ASOF LEFT JOIN reliable AS later
           ON later.player = asked.player AND asked.event_date <= later.version
)
SELECT tournament_id, round_no, player_a, player_b, score_a, score_b, faction_a, faction_b,
       a.rating AS rating_a, b.rating AS rating_b, m.event_date, store, status, region, city
FROM league_matches AS m
LEFT JOIN found AS a ON a.player = m.player_a AND a.event_date = m.event_date
LEFT JOIN found AS b ON b.player = m.player_b AND b.event_date = m.event_date
