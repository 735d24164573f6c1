-- uses: ingest_export_files as raw_matches, update_ratings, merge_players, merge_entries
WITH listed AS (
    SELECT 'full' AS board, player, round(rating, 9) AS rating FROM update_ratings
    UNION ALL
    SELECT 'active', player, round(rating, 9)
    FROM update_ratings
    JOIN (SELECT player, max(event_date) AS last_played FROM merge_entries GROUP BY player)
         USING (player)
    WHERE last_played >= version - 91
),
-- Title case: a letter is upper case unless a letter, a mark or an apostrophe precedes it.
titled AS (
    SELECT player, list_transform([name, team], lambda text: array_to_string(list_transform(
               regexp_extract_all(text, '[\pL\pM'']+|[^\pL\pM'']+'),
               lambda word: upper(substr(word, 1, 1)) || lower(substr(word, 2))), '')) AS shown
    FROM merge_players
)
SELECT board,
       CASE WHEN rating IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY board ORDER BY rating DESC) AS INT) END AS rank,
       shown[1] AS name, player, coalesce(shown[2], '') AS team, round_even(rating, 1) AS rating
FROM listed LEFT JOIN titled USING (player)
