-- uses: batch_sides
SELECT * FROM batch_sides QUALIFY export_date = min(export_date) OVER (PARTITION BY tournament_id)
