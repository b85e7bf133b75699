-- uses: csv_lines
WITH cells AS (
    SELECT origin, file_id, line_no, generate_subscripts(names, 1)::INT AS column_no,
           unnest(names) AS column_name, unnest(fields) AS text
    FROM csv_lines
    WHERE len(fields) = len(names)
), counted AS (
    SELECT origin, file_id, column_no, column_name,
           count(*) FILTER (value NOT IN ('', 'NaN')) AS present_values,
           count(*) FILTER (value IN ('', 'NaN')) AS missing_values,
           count(try_cast(value AS INT)) FILTER (regexp_full_match(value, '-?[0-9]+')) AS ints,
           count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '-?[0-9]+')) AS bigints,
           count(*) FILTER (regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(value AS DOUBLE)))
               AS doubles
    FROM (SELECT *, IF(line_no <> 1, text, NULL) AS value FROM cells)
    GROUP BY ALL
)
SELECT origin, file_id, column_no, column_name,
       CASE WHEN column_name = 'week' THEN 'int' WHEN column_name = 'demand' THEN 'double'
            WHEN present_values = 0 THEN 'string' WHEN bigints = present_values THEN 'bigint'
            WHEN doubles = present_values THEN 'double' ELSE 'string' END AS column_type,
       present_values, missing_values,
       CASE column_type WHEN 'int' THEN present_values - ints WHEN 'double' THEN present_values - doubles ELSE 0 END
           AS unfit_values
FROM counted
