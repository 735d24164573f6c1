-- uses: batch_sides, next_run_date
SELECT *, false AS is_new FROM ledger
UNION ALL
SELECT DISTINCT tournament_id, (SELECT run_date FROM next_run_date), true FROM batch_sides
