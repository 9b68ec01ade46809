-- uses: model_vectors, served_terms
WITH swept AS (
    SELECT id, x, 'age' AS swept, unnest(range(18, 71)) AS age, x[2] AS priors FROM model_vectors
    UNION ALL
    SELECT id, x, 'priors_count14', x[1], unnest(range(0, 51)) FROM model_vectors
), vectors AS (
    SELECT id, swept, if(swept = 'age', age, priors)::INT AS grid_value,
           unnest(range(1, 10)) AS place,
           unnest([age, priors, x[3], x[4], x[5], priors / greatest(least(age - 18, 14), 1),
                   (priors > 3)::INT, x[8], x[9]]) AS changed
    FROM swept
), scored AS (
    SELECT swept, grid_value,
           1 / (1 + exp(-intercept - sum(coef * (changed - mean) / scale))) AS probability
    FROM vectors JOIN served_terms USING (place)
    GROUP BY id, swept, grid_value, intercept
)
SELECT swept AS feature, grid_value, avg(probability) AS mean_probability,
       count(*) FILTER (probability >= 0.5) AS high_risk
FROM scored
GROUP BY swept, grid_value
