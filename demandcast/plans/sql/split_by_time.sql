-- uses: sales
SELECT row_id, week, log_demand AS label, week >= 9 AS is_valid FROM sales
