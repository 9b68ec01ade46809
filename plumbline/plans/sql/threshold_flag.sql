-- uses: gold_features
SELECT id, priors_count14, high_prior_count FROM gold_features
