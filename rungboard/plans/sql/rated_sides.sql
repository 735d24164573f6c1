-- uses: clean_sides
-- The terms of the rating rule that do not depend on ratings. Side b of a self-match weighs 0.
SELECT *,
       CAST(sign(won - lost) + 1 AS DOUBLE) / 2 AS actual,
       CAST(CASE WHEN side = 'b' AND player = opponent THEN 0
                 WHEN abs(won - lost) = 1 AND won > 0 AND lost > 0 THEN 0.75
                 ELSE 1 END AS DOUBLE) AS margin,
       CASE WHEN won + lost = 0 THEN 1 ELSE won + lost END AS games
FROM clean_sides
