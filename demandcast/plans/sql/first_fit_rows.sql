-- uses: depot_activity
SELECT row_id, week, row_number() OVER (ORDER BY week, row_id) AS row_no
FROM sales_history JOIN depot_activity USING (depot_id)
WHERE week BETWEEN 7 AND 9
QUALIFY row_no <= 3000000
