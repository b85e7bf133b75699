-- uses: training_variants
SELECT * EXCLUDE (variant, lag1) FROM training_variants WHERE variant = 'two_ahead'
