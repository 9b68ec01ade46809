-- uses: usable_predictions
SELECT run_id, id, y_prob AS probability, (y_prob >= 0.5)::INT AS prediction,
       if(y_prob >= 0.5, 'High Risk', 'Low Risk') AS risk_label
FROM usable_predictions
