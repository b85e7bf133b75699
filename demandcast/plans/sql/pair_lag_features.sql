-- uses: lag_variants
SELECT * EXCLUDE (kind, variant) FROM lag_variants WHERE kind = 'sold' AND variant = 'plain'
