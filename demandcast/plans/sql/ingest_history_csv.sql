-- uses: csv_verdicts
SELECT * EXCLUDE (origin, line, reason, bad_column, id) FROM csv_verdicts WHERE origin = 'history' AND reason IS NULL
