-- uses: request_values, served_terms
SELECT request_id, 1 / (1 + exp(-intercept - sum(coef * (x - mean) / scale))) AS probability
FROM request_values JOIN served_terms USING (feature)
GROUP BY request_id, intercept
