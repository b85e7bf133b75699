-- uses: training_variants
SELECT * EXCLUDE (variant) FROM training_variants WHERE variant = 'plain'
