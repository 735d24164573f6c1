-- uses: pre_match_features
SELECT *, (sign(CAST(score_a AS BIGINT) - score_b) + 1) / 2 AS earned_a
FROM pre_match_features
WHERE rating_a IS NOT NULL AND rating_b IS NOT NULL
  AND player_a <> player_b AND 'bye' NOT IN (player_a, player_b)
