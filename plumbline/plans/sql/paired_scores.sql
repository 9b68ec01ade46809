-- uses: usable_predictions, silver_clean
SELECT predictions.*, v_decile_score
FROM usable_predictions AS predictions JOIN silver_clean USING (id)
