-- Every line of every file with its fields, null if its quotes are misplaced, and its file's column names.
WITH lines AS (
    SELECT 'history' AS origin, * FROM history_csv_lines UNION ALL SELECT 'requests', * FROM request_csv_lines
), split AS (
    SELECT * EXCLUDE (raw), CASE WHEN line <> '' AND array_to_string(raw, ',') = line THEN [
        trim(IF(contains(field, '"'), replace(trim(field, ' ')[2:-2], '""', '"'), field), ' ') FOR field IN raw
    ] END AS fields
    FROM (SELECT *, regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^",]*),', 1) AS raw FROM lines)
)
SELECT *, any_value(IF(line_no = 1, fields, NULL)) OVER (PARTITION BY origin, file_id) AS names FROM split
