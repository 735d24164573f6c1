-- Every export row with the day of play that its tournament id spells, if any.
WITH digits AS (
    SELECT *, regexp_extract(tournament_id, '[0-9]+') AS run FROM raw_matches
)
SELECT * EXCLUDE (run),
       CAST(try_strptime(CASE WHEN length(run) = 8 AND run NOT LIKE '0000%' THEN run
                              WHEN length(run) = 6 THEN '20' || run END, '%Y%m%d') AS DATE)
           AS event_date
FROM digits
