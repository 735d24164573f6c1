-- uses: registered_players
-- Title case: a letter is upper case unless a letter, a mark or an apostrophe precedes it.
WITH titled AS (
    SELECT player, list_transform([name, team], lambda text: array_to_string(list_transform(
               regexp_extract_all(text, '[\pL\pM'']+|[^\pL\pM'']+'),
               lambda word: upper(substr(word, 1, 1)) || lower(substr(word, 2))), '')) AS shown
    FROM registered_players
)
SELECT player, shown[1] AS name, shown[2] AS team FROM titled
