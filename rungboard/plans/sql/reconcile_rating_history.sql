-- uses: rating_history
WITH first_runs AS (
    SELECT tournament_id, min(computed_on) <= DATE '2024-09-24' AS in_backfill,
           min(computed_on) - CASE WHEN in_backfill THEN 7 ELSE 0 END AS version
    FROM ledger GROUP BY tournament_id
), sides AS (
    SELECT version, in_backfill,
           unnest([player_a, player_b]) AS player, unnest([player_b, player_a]) AS opponent,
           CAST(unnest([score_a, score_b]) AS BIGINT) AS won, unnest([score_b, score_a]) AS lost,
           unnest([true, player_a <> player_b]) AS is_rated
    FROM results AS r JOIN first_runs AS f ON r.tournament_id IS NOT DISTINCT FROM f.tournament_id
    WHERE version IN (SELECT version FROM ratings)
), opened AS (
    SELECT version, player,
           coalesce((SELECT h.rating FROM rating_history AS h
                     WHERE h.player = c.player AND h.version < c.version
                     ORDER BY h.version DESC LIMIT 1), 1400) AS opening,
           coalesce((SELECT sum(CASE WHEN won + lost = 0 THEN 1 ELSE won + lost END) FROM sides AS s
                     WHERE s.player = c.player AND s.version < c.version), 0) AS games
    FROM (SELECT version, player FROM ratings UNION SELECT version, player FROM sides) AS c
), gains AS (
    SELECT s.version, s.player, count(*) AS matches,
           sum(CASE WHEN in_backfill OR p.games < 40 THEN 40 ELSE 20 END
               * CASE WHEN abs(won - lost) = 1 AND won > 0 AND lost > 0 THEN 0.75 ELSE 1 END
               * ((sign(won - lost) + 1) / 2 - 1 / (1 + pow(10, (o.opening - p.opening) / 1135.77)))
           ) AS gain
    FROM sides AS s
    JOIN opened AS p ON p.version = s.version AND p.player = s.player
    JOIN opened AS o ON o.version = s.version AND o.player = s.opponent
    WHERE is_rated GROUP BY ALL
)
SELECT version, player, opening, coalesce(matches, 0) AS matches,
       opening + coalesce(gain, 0) AS recomputed, rating AS stored,
       coalesce(abs(rating - recomputed) <= 0.05, false) AS agrees
FROM opened LEFT JOIN gains USING (version, player) LEFT JOIN rating_history USING (version, player)
