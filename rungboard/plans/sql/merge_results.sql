-- uses: build_results
SELECT *, false AS is_new FROM results
UNION ALL
SELECT *, true FROM build_results ANTI JOIN entries USING (tournament_id)
