-- uses: model_values, model_terms
SELECT run_id, id, intercept + sum(coef * (x - mean) / scale) AS margin,
       1 / (1 + exp(-margin)) AS probability, (probability >= 0.5)::INT AS prediction
FROM model_values JOIN model_terms USING (feature)
GROUP BY run_id, id, intercept
