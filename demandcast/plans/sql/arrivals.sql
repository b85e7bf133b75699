-- uses: sales
SELECT *, week < max(week) OVER (ORDER BY row_id) AS is_late FROM sales
