WITH pending AS (
    SELECT tournament_id, min(export_date) AS pending_on
    FROM raw_matches
    WHERE status = 'Pendiente' AND tournament_id IS NOT NULL
    GROUP BY tournament_id
)
SELECT p.tournament_id, pending_on, min(r.export_date) AS reported_on,
       CAST(reported_on - pending_on AS INT) AS delay_days
FROM pending AS p
LEFT JOIN raw_matches AS r
       ON r.tournament_id = p.tournament_id AND r.status = 'Reportado'
      AND r.export_date >= pending_on
GROUP BY p.tournament_id, pending_on
