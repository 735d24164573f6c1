-- uses: rating_history
SELECT * FROM rating_history WHERE version = (SELECT max(version) FROM ratings)
