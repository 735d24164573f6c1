-- uses: player_match_history, rating_history
WITH sides AS (
    SELECT * FROM player_match_history WHERE player <> opponent AND 'bye' NOT IN (player, opponent)
),
records AS (
    SELECT player, count(*) FILTER (outcome = 'win') AS wins,
           count(*) FILTER (outcome = 'draw') AS draws,
           count(*) FILTER (outcome = 'lose') AS losses,
           count(DISTINCT tournament_id) AS tournaments, count(DISTINCT opponent) AS opponents,
           min(event_date) AS first_played, max(event_date) AS last_played
    FROM sides
    GROUP BY player
),
favourites AS (
    SELECT player, faction AS main_faction
    FROM sides
    WHERE faction IS NOT NULL
    GROUP BY player, faction
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, faction) = 1
),
peaks AS (
    SELECT player, rating AS peak_rating, version AS peak_version
    FROM rating_history
    WHERE rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY rating DESC, version) = 1
)
SELECT * FROM records LEFT JOIN favourites USING (player) LEFT JOIN peaks USING (player)
