-- uses: usable_predictions
SELECT run_id, race, threshold_pct,
       count(*) FILTER (y_true = 0 AND y_prob > threshold_pct / 100) AS fp,
       count(*) FILTER (y_true = 1 AND y_prob <= threshold_pct / 100) AS fn,
       fp / greatest(count(*) FILTER (y_true = 0), 1) AS fpr,
       fn / greatest(count(*) FILTER (y_true = 1), 1) AS fnr
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM usable_predictions)
GROUP BY run_id, race, threshold_pct
