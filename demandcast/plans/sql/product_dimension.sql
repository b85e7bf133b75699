-- uses: product_attributes, product_prices
SELECT product_id, weight, pieces, weight_per_piece, brand,
       round_even(round(coalesce(price, avg(price) OVER ()) * 1e9) / 1e5, 0) / 1e4 AS price
FROM product_attributes JOIN product_prices USING (product_id)
