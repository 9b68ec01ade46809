-- uses: gold_features
SELECT * FROM gold_features
