-- uses: forecastable_matches
WITH wins AS (
    SELECT *, player_a AS winner, player_b AS loser, rating_b - rating_a AS gap
    FROM forecastable_matches WHERE score_a > score_b
    UNION ALL
    SELECT *, player_b, player_a, rating_a - rating_b
    FROM forecastable_matches WHERE score_b > score_a
)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY gap DESC) AS INT) AS rank,
       tournament_id, round_no, winner, loser, gap
FROM wins
WHERE gap > 0
QUALIFY rank <= 10
