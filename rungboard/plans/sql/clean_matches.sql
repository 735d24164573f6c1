-- uses: dated_export
SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week
FROM dated_export
WHERE player_a IS NOT NULL AND player_b IS NOT NULL
  AND score_a IS NOT NULL AND score_b IS NOT NULL
  AND status = 'Reportado' AND game <> 'Lanzamiento' AND event_date IS NOT NULL
