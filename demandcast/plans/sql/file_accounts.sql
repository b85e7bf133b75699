-- uses: ingest_history_csv
SELECT file_id, count(week) AS accepted_lines,
       count(*) FILTER (line_no <> 1 AND line <> '' AND week IS NULL) AS rejected_lines,
       count(*) FILTER (line_no <> 1 AND coalesce(line, '') = '') AS skipped_lines,
       coalesce(sum(demand), 0) AS demand, min(week) AS first_week, max(week) AS last_week
FROM history_csv_lines LEFT JOIN ingest_history_csv USING (file_id, line_no)
GROUP BY file_id
