-- uses: usable_predictions
SELECT run_id, id, round_even(10000 * y_prob, 0) / 10000 AS risk_score,
       printf('%.1f%%', 100 * y_prob) AS risk_percent
FROM usable_predictions
