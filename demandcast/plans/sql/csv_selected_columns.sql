-- uses: csv_values
SELECT file_id, line_no, number['week']::INT AS week, number['product_id']::BIGINT AS product_id,
       number['client_id']::BIGINT AS client_id, number['demand']::DOUBLE AS demand
FROM csv_values
WHERE origin = 'history' AND has_shape
  AND list_has_all(names, ['week', 'product_id', 'client_id', 'demand'])
  AND NOT list_has_any(faulty, ['week', 'product_id', 'client_id', 'demand'])
