-- uses: usable_predictions
SELECT run_id, race, least(floor(10 * y_prob), 9)::INT AS bin_no, count(*) AS n,
       avg(y_prob) AS mean_probability, avg(y_true) AS positive_rate,
       avg((y_prob - y_true) ** 2) AS brier
FROM usable_predictions
GROUP BY ALL
