-- uses: gold_features
SELECT id, age, priors_count14, prior_crime_density FROM gold_features
