-- uses: faction_share_by_store, faction_matchups
SELECT own.store, own.faction, sum(field.pct * coalesce(m.score_rate, 0.5)) AS expected_score,
       CAST(rank() OVER (PARTITION BY own.store ORDER BY round(expected_score, 9) DESC) AS INT)
           AS rank
FROM faction_share_by_store AS own
JOIN faction_share_by_store AS field ON field.store = own.store
LEFT JOIN faction_matchups AS m ON m.faction = own.faction AND m.opponent_faction = field.faction
WHERE own.faction IS NOT NULL
GROUP BY own.store, own.faction
