-- uses: clean_matches
WITH marked AS (
    SELECT row_seq,
           export_date - event_date > 14 AS is_late,
           tournament_id IN (SELECT tournament_id FROM entries) AS is_stored,
           row_number() OVER (
               PARTITION BY tournament_id, round_no, player_a, player_b, score_a, score_b
               ORDER BY export_date, row_seq) > 1 AS is_repeat
    FROM clean_matches
)
SELECT export_date, count(*) AS raw_rows, count(is_repeat) AS clean_rows,
       count(*) FILTER (is_late) AS late_rows, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (is_repeat) AS repeated_rows
FROM raw_matches LEFT JOIN marked USING (row_seq)
GROUP BY export_date
