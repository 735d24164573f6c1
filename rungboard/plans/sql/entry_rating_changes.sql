-- uses: rating_history
SELECT e.*, earlier.version AS version_before, earlier.rating AS rating_before,
       later.version AS version_after, later.rating AS rating_after,
       later.rating - earlier.rating AS change
FROM (SELECT DISTINCT tournament_id, player, event_date
      FROM entries WHERE player <> 'bye' AND event_date IS NOT NULL) AS e
ASOF LEFT JOIN rating_history AS earlier
       ON earlier.player = e.player AND e.event_date > earlier.version
ASOF LEFT JOIN rating_history AS later ON later.player = e.player AND e.event_date <= later.version
