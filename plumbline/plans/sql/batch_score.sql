-- uses: request_probabilities
SELECT request_id, round(probability, 4) AS risk_score, (probability >= 0.5)::INT AS prediction,
       if(probability >= 0.5, 'High Risk', 'Low Risk') AS risk_label
FROM request_probabilities
