-- The sales history with NaN as null, and each sale's unit price and log-scale demand.
SELECT *, sales_amount / nullif(units_sold, 0) AS unit_price,
       ln(1 + CASE WHEN demand > -1 THEN demand END) AS log_demand
FROM (
    SELECT * REPLACE (
        IF(isnan(sales_amount), NULL, sales_amount) AS sales_amount,
        IF(isnan(returns_amount), NULL, returns_amount) AS returns_amount,
        IF(isnan(demand), NULL, demand) AS demand
    )
    FROM sales_history
)
