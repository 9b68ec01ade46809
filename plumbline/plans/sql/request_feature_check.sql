-- uses: request_values, request_probabilities, served_terms
WITH vectors AS (
    SELECT request_id, court_id, list(x ORDER BY place) AS v
    FROM request_values
    GROUP BY request_id, court_id
), compared AS (
    SELECT request_id, court_id, unnest(range(1, 10)) AS place, unnest(v) AS sent,
           unnest([v[1], v[2], v[3], v[4], (v[3] + v[4] > 0)::INT,
                   v[2] / greatest(least(v[1] - 18, 14), 1), (v[2] > 3)::INT, v[8], v[9]]) AS due
    FROM vectors
), rescored AS (
    SELECT request_id, court_id, list(abs(sent - due) > 0.000001 ORDER BY place) AS wrong,
           1 / (1 + exp(-intercept - sum(coef * (due - mean) / scale))) AS corrected
    FROM compared JOIN served_terms USING (place)
    GROUP BY request_id, court_id, intercept
)
SELECT court_id, count(*) AS requests, count(*) FILTER (wrong[5]) AS wrong_juvenile,
       count(*) FILTER (wrong[6]) AS wrong_density, count(*) FILTER (wrong[7]) AS wrong_high_prior,
       count(*) FILTER ((probability >= 0.5) <> (corrected >= 0.5)) AS flipped
FROM rescored JOIN request_probabilities USING (request_id)
GROUP BY court_id
