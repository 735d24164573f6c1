-- uses: attendance
SELECT player, max(event_date) AS last_played,
       CAST(max(max(event_date)) OVER () - last_played AS INT) AS idle_days,
       idle_days <= 91 AS is_active
FROM attendance
GROUP BY player
