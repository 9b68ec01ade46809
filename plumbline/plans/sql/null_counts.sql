-- uses: both_layers
SELECT layer, count(id) AS n,
       n - count(is_violent_recid) AS null_label, n - count(v_decile_score) AS null_score,
       n - count(age) AS null_age, n - count(priors_count14) AS null_priors,
       n - count(race) AS null_race,
       min(v_decile_score) AS min_score, max(v_decile_score) AS max_score
FROM (VALUES ('bronze'), ('silver')) AS layers(layer) LEFT JOIN both_layers USING (layer)
GROUP BY layer
