-- uses: usable_predictions
SELECT run_id, race, count(*) AS n,
       count(*) FILTER (y_true = 0 AND y_prob <= 0.5) AS tn,
       count(*) FILTER (y_true = 0 AND y_prob > 0.5) AS fp,
       count(*) FILTER (y_true = 1 AND y_prob <= 0.5) AS fn,
       count(*) FILTER (y_true = 1 AND y_prob > 0.5) AS tp
FROM usable_predictions
GROUP BY run_id, race
