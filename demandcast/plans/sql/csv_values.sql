-- uses: csv_lines
-- The data lines with the valid numbers they hold by column name, and the columns that are faulty, in order.
WITH declared AS (
    SELECT unnest([
        'id', 'week', 'depot_id', 'channel_id', 'route_id', 'client_id', 'product_id',
        'units_sold', 'sales_amount', 'units_returned', 'returns_amount', 'demand'
    ]) AS name, unnest(range(12)) AS place, *
    FROM csv_lines
    WHERE line_no <> 1 AND line <> ''
), checked AS (
    SELECT *, fields[list_position(names, name)] AS text, CASE
        WHEN name IN ('sales_amount', 'returns_amount', 'demand')
            THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        WHEN name IN ('week', 'units_sold', 'units_returned')
            THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INT) IS NOT NULL
        ELSE regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
    END AS is_number
    FROM declared
)
SELECT origin, file_id, line_no, line, coalesce(names, []) AS names,
       coalesce(len(fields) = len(names), false) AS has_shape,
       map(list(name), list(IF(is_number, text, NULL))) AS number,
       coalesce(list(name ORDER BY place) FILTER (
           text IS NOT NULL AND NOT is_number AND NOT (place >= 7 AND text IN ('', 'NaN'))
       ), []) AS faulty
FROM checked
GROUP BY origin, file_id, line_no, line, checked.names, fields
