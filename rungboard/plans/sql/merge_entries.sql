-- uses: build_entries
SELECT *, false AS is_new FROM entries
UNION ALL
SELECT *, true FROM build_entries ANTI JOIN entries USING (tournament_id)
