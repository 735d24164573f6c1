-- uses: attendance, rating_history
SELECT tournament_id, count(*) AS players, count(*) FILTER (rating IS NULL) AS unrated,
       avg(coalesce(rating, 1400)) AS mean_rating, median(coalesce(rating, 1400)) AS median_rating,
       max(coalesce(rating, 1400)) AS top_rating
FROM attendance AS e
ASOF LEFT JOIN rating_history AS h
       ON h.player = e.player AND CAST(date_trunc('week', e.event_date) AS DATE) > h.version
WHERE tournament_id IS NOT NULL
GROUP BY tournament_id
