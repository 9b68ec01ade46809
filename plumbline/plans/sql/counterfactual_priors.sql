-- uses: model_vectors, score_saved_model, served_terms
WITH high_risk AS (
    SELECT id, race, x, probability
    FROM model_vectors JOIN score_saved_model USING (id)
    WHERE run_id = 'linear_live' AND prediction = 1
), candidates AS (
    SELECT id, priors, unnest(range(1, 10)) AS place,
           unnest([x[1], priors, x[3], x[4], x[5], priors / greatest(least(x[1] - 18, 14), 1),
                   (priors > 3)::INT, x[8], x[9]]) AS changed
    FROM (SELECT id, x, unnest(range(least(x[2], 51)::INT)) AS priors FROM high_risk)
), low_risk AS (
    SELECT id, priors, 1 / (1 + exp(-intercept - sum(coef * (changed - mean) / scale))) AS lowered
    FROM candidates JOIN served_terms USING (place)
    GROUP BY id, priors, intercept
    HAVING lowered < 0.5
)
SELECT id, race, x[2]::INT AS priors_count14, probability,
       max(priors)::INT AS low_risk_priors, arg_max(lowered, priors) AS new_probability
FROM high_risk LEFT JOIN low_risk USING (id)
GROUP BY ALL
