-- uses: valid_records
SELECT id, count(*) AS copies,
       count(DISTINCT (is_violent_recid, v_decile_score, race, age, sex, age_cat,
                       juv_fel_count, juv_misd_count, priors_count14, c_charge_degree)) AS versions,
       concat_ws(',',
           if(count(DISTINCT [is_violent_recid]) > 1, 'is_violent_recid', NULL),
           if(count(DISTINCT [v_decile_score]) > 1, 'v_decile_score', NULL),
           if(count(DISTINCT [race]) > 1, 'race', NULL),
           if(count(DISTINCT [age]) > 1, 'age', NULL),
           if(count(DISTINCT [sex]) > 1, 'sex', NULL),
           if(count(DISTINCT [age_cat]) > 1, 'age_cat', NULL),
           if(count(DISTINCT [juv_fel_count]) > 1, 'juv_fel_count', NULL),
           if(count(DISTINCT [juv_misd_count]) > 1, 'juv_misd_count', NULL),
           if(count(DISTINCT [priors_count14]) > 1, 'priors_count14', NULL),
           if(count(DISTINCT [c_charge_degree]) > 1, 'c_charge_degree', NULL)) AS differing_columns
FROM valid_records
GROUP BY id
HAVING versions > 1
