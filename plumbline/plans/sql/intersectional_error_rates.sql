-- uses: silver_clean
SELECT ['race,sex,age_cat', 'race,sex', 'race,age_cat', 'race', 'sex,age_cat', 'sex', 'age_cat',
        'all'][grouping(race, sex, age_cat) + 1] AS grouped_by,
       race, sex, age_cat, count(*) AS n,
       count(*) FILTER (is_violent_recid = 0 AND v_decile_score < 5) AS tn,
       count(*) FILTER (is_violent_recid = 0 AND v_decile_score >= 5) AS fp,
       count(*) FILTER (is_violent_recid = 1 AND v_decile_score < 5) AS fn,
       count(*) FILTER (is_violent_recid = 1 AND v_decile_score >= 5) AS tp,
       round_even(1000 * fp / greatest(fp + tn, 1), 0) / 1000 AS fpr,
       round_even(1000 * fn / greatest(fn + tp, 1), 0) / 1000 AS fnr
FROM silver_clean
GROUP BY CUBE (race, sex, age_cat)
HAVING n > 0
