-- uses: silver_clean
SELECT race, count(*) AS negatives, avg(flag) AS fpr, avg(stratum_rate) AS expected_fpr,
       fpr / nullif(expected_fpr, 0) AS fpr_ratio
FROM (
    SELECT race, (v_decile_score >= 5)::INT AS flag,
           avg(flag) OVER (PARTITION BY priors_count14, age_cat) AS stratum_rate
    FROM silver_clean
    WHERE is_violent_recid = 0)
GROUP BY race
