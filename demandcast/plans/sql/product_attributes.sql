-- Splitting at white space leaves the inner tokens between the first and the last element.
WITH split AS (
    SELECT product_id, replace(product_name, 'ml', 'g') AS product_name,
           regexp_split_to_array(replace(product_name, 'ml', 'g'), '[\t-\r\x{85}\p{Z}]+') AS tokens
    FROM product_catalog
), found AS (
    SELECT product_id, product_name,
           [token FOR token IN tokens[2:-2] IF regexp_full_match(token, '[0-9]{1,9}[Kk]*g')][1] AS size_token,
           [token FOR token IN tokens[2:-2] IF regexp_full_match(token, '[0-9]{1,9}p')][1] AS count_token,
           [token FOR token IN tokens IF token <> ''][-2] AS brand
    FROM split
), sized AS (
    SELECT *, coalesce(rtrim(count_token, 'p')::INT, 1) AS pieces,
           rtrim(size_token, 'Kkg')::DOUBLE * IF(regexp_matches(size_token, '[0-9][Kk]g'), 1000, 1) AS own_grams
    FROM found
)
SELECT product_id, product_name, round_even(grams, 0) AS weight, pieces,
       round_even(grams / nullif(pieces, 0), 0) AS weight_per_piece, brand
FROM (SELECT *, coalesce(own_grams, avg(own_grams) OVER ()) AS grams FROM sized)
