-- uses: model_values, served_terms
WITH negatives AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS overall FROM model_values WHERE label = 0
)
SELECT race, feature, count(*) AS n, avg(x) AS mean_value,
       avg(coef * (x - overall) / scale) AS phi_gap
FROM negatives JOIN served_terms USING (feature)
GROUP BY race, feature
