-- uses: csv_verdicts, ingest_request_csv
SELECT origin, file_id, line_no, coalesce(reason, 'repeated_id') AS reason, bad_column, line
FROM csv_verdicts LEFT JOIN ingest_request_csv USING (file_id, line_no)
WHERE csv_verdicts.reason IS NOT NULL OR (origin = 'requests' AND times_seen IS NULL)
