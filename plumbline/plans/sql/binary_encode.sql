-- uses: silver_clean, gold_features
SELECT id, sex, sex_binary FROM silver_clean JOIN gold_features USING (id)
