-- uses: csv_verdicts
SELECT id, week, depot_id, channel_id, route_id, client_id, product_id, file_id, line_no,
       count(*) OVER (PARTITION BY id) AS times_seen
FROM csv_verdicts
WHERE origin = 'requests' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, line_no) = 1
