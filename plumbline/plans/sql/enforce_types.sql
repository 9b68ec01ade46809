-- uses: bronze_ingest
SELECT id, is_violent_recid, v_decile_score, race, age, sex, age_cat,
       juv_fel_count, juv_misd_count, priors_count14, c_charge_degree
FROM bronze_ingest
