-- uses: project_columns
SELECT *
FROM project_columns
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY is_violent_recid, v_decile_score, race, age, sex, age_cat,
             juv_fel_count, juv_misd_count, priors_count14, c_charge_degree) = 1
