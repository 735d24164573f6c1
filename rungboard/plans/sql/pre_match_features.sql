-- uses: league_matches, rating_history
WITH found AS (
    SELECT asked.player, asked.event_date, known.rating
    FROM (SELECT DISTINCT unnest([player_a, player_b]) AS player, event_date
          FROM league_matches WHERE event_date IS NOT NULL) AS asked
    ASOF JOIN (SELECT * FROM rating_history WHERE version >= DATE '2024-08-01') AS known
      ON known.player = asked.player
     AND CAST(date_trunc('week', asked.event_date) AS DATE) > known.version
)
SELECT tournament_id, round_no, player_a, player_b, score_a, score_b, faction_a, faction_b,
       a.rating AS rating_a, b.rating AS rating_b, m.event_date, store, status, region, city
FROM league_matches AS m
LEFT JOIN found AS a ON a.player = m.player_a AND a.event_date = m.event_date
LEFT JOIN found AS b ON b.player = m.player_b AND b.event_date = m.event_date
