-- uses: model_values, stratified_split, train_moments, model_terms
SELECT run_id, id, feature, x AS feature_value, coef * (x - train_mean) / scale + 0 AS phi
FROM model_values
JOIN stratified_split USING (id)
JOIN train_moments USING (feature)
JOIN model_terms USING (feature)
WHERE split = 'test'
