-- uses: rated_sides
SELECT * FROM rated_sides ANTI JOIN entries USING (tournament_id)
