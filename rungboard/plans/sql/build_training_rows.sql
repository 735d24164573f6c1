-- uses: match_features
SELECT tournament_id, round_no, player_a AS player, faction_a AS faction, rating_a AS rating,
       event_date, store, status, region, city,
       CASE WHEN score_a > score_b THEN 'win' WHEN score_a = score_b THEN 'draw' ELSE 'lose' END
           AS target
FROM match_features
UNION ALL
SELECT tournament_id, round_no, player_b, faction_b, rating_b, event_date, store, status, region,
       city,
       CASE WHEN score_b > score_a THEN 'win' WHEN score_b = score_a THEN 'draw' ELSE 'lose' END
FROM match_features
