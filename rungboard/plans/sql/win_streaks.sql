-- uses: player_match_history
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY event_date, tournament_id, round_no,
                                 opponent, games_for, games_against) AS place,
           count(*) OVER (PARTITION BY player) AS places
    FROM player_match_history
    WHERE player <> opponent AND 'bye' NOT IN (player, opponent)
      AND event_date IS NOT NULL AND tournament_id IS NOT NULL AND round_no IS NOT NULL
),
streaks AS (
    SELECT player, count(*) AS length, min(event_date) AS began_on, min(place) AS began_at,
           bool_or(place = places) AS is_last
    FROM (SELECT *, place - row_number() OVER (PARTITION BY player ORDER BY place) AS run
          FROM ordered WHERE outcome = 'win')
    GROUP BY player, run
)
SELECT player, coalesce(max(length), 0) AS longest_streak,
       first(began_on ORDER BY length DESC, began_at) AS streak_start,
       coalesce(max(length) FILTER (is_last), 0) AS current_streak
FROM (SELECT DISTINCT player FROM ordered) LEFT JOIN streaks USING (player)
GROUP BY player
