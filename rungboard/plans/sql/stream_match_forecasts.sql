-- uses: newest_ratings
SELECT row_seq, player_a, player_b, coalesce(a.rating, 1400) AS rating_a,
       coalesce(b.rating, 1400) AS rating_b,
       1 / (1 + pow(10, (rating_b - rating_a) / 1135.77)) AS expected_a,
       CASE WHEN score_a IS NOT NULL AND score_b IS NOT NULL
            THEN (score_a > score_b AND rating_b - rating_a >= 200)
              OR (score_b > score_a AND rating_a - rating_b >= 200) END AS upset
FROM raw_matches
LEFT JOIN newest_ratings AS a ON a.player = player_a
LEFT JOIN newest_ratings AS b ON b.player = player_b
WHERE player_a <> player_b AND 'bye' NOT IN (player_a, player_b)
