-- uses: clean_sides
SELECT player, first(name ORDER BY export_date, row_seq, side) AS name,
       last(name ORDER BY export_date, row_seq, side) FILTER (name IS NOT NULL) AS latest_name,
       min(export_date) AS first_export, max(event_date) AS last_played
FROM clean_sides
GROUP BY player
