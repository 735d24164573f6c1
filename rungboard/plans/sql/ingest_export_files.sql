WITH split AS (
    SELECT *,
           row_seq = min(row_seq) OVER (PARTITION BY file_name) AS is_header,
           line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_sound,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: trim(
                   CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END,
                   ' ' || chr(9))) AS fields
    FROM export_lines
),
named AS (
    SELECT line.row_seq, line.export_date,
           list_transform(
               ['tournament_id', 'tournament_name', 'store', 'status', 'game', 'format', 'round_no',
                'player_a', 'player_b', 'name_a', 'name_b', 'faction_a', 'faction_b',
                'score_a', 'score_b'],
               lambda name: nullif(nullif(line.fields[list_position(header.fields, name)], ''),
               'NA')
           ) AS texts,
           list_transform(texts, lambda text:
               CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS INT) END
           ) AS numbers
    FROM split AS line JOIN split AS header USING (file_name)
    WHERE header.is_header AND header.is_sound AND NOT line.is_header AND line.is_sound
      AND len(line.fields) = len(header.fields)
)
SELECT row_seq, export_date,
       texts[1] AS tournament_id, texts[2] AS tournament_name, texts[3] AS store,
       texts[4] AS status, texts[5] AS game, texts[6] AS format, numbers[7] AS round_no,
       texts[8] AS player_a, texts[9] AS player_b, texts[10] AS name_a, texts[11] AS name_b,
       texts[12] AS faction_a, texts[13] AS faction_b, numbers[14] AS score_a,
       numbers[15] AS score_b
FROM named
