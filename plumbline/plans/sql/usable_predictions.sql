SELECT DISTINCT *
FROM run_predictions
WHERE y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1
