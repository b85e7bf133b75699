-- uses: csv_values
-- The data lines with their typed values, and the reason why each cannot be loaded, if any.
WITH judged AS (
    SELECT *, list_concat(
               ['week', 'depot_id', 'channel_id', 'route_id', 'client_id', 'product_id'],
               IF(origin = 'requests', ['id'], [])
           ) AS required,
           [name FOR name IN faulty IF IF(origin = 'requests', name LIKE '%id' OR name = 'week', name <> 'id')][1]
               AS fault
    FROM csv_values
)
SELECT origin, file_id, line_no, line,
       CASE WHEN NOT list_has_all(names, required) THEN 'bad_header' WHEN NOT has_shape THEN 'bad_shape'
            WHEN fault IS NOT NULL THEN 'bad_value' END AS reason,
       IF(reason = 'bad_value', fault, NULL) AS bad_column,
       number['id']::BIGINT AS id, number['week']::INT AS week, number['depot_id']::BIGINT AS depot_id,
       number['channel_id']::BIGINT AS channel_id, number['route_id']::BIGINT AS route_id,
       number['client_id']::BIGINT AS client_id, number['product_id']::BIGINT AS product_id,
       number['units_sold']::INT AS units_sold, number['sales_amount']::DOUBLE AS sales_amount,
       number['units_returned']::INT AS units_returned, number['returns_amount']::DOUBLE AS returns_amount,
       number['demand']::DOUBLE AS demand
FROM judged
