-- uses: silver_clean, gold_features
SELECT id, c_charge_degree, charge_severity_score FROM silver_clean JOIN gold_features USING (id)
