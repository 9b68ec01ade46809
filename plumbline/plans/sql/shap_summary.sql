-- uses: linear_shap
SELECT feature, feature_value, count(*) AS n, avg(phi) AS phi
FROM linear_shap
GROUP BY feature, feature_value
