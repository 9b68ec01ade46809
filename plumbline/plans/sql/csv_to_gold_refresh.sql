-- uses: bronze_ingest
SELECT id, is_violent_recid, v_decile_score, race,
       age, priors_count14, juv_fel_count, juv_misd_count,
       if(juv_fel_count::BIGINT + juv_misd_count > 0, 1, 0) AS is_juvenile_offender,
       priors_count14 / greatest(least(age::BIGINT - 18, 14), 1) AS prior_crime_density,
       CASE WHEN priors_count14 > 3 THEN 1 ELSE 0 END AS high_prior_count,
       CASE c_charge_degree WHEN 'F' THEN 2 WHEN 'M' THEN 1 ELSE 0 END AS charge_severity_score,
       CASE sex WHEN 'Male' THEN 1 ELSE 0 END AS sex_binary
FROM bronze_ingest
WHERE is_violent_recid IS NOT NULL AND v_decile_score BETWEEN 1 AND 10
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY is_violent_recid, v_decile_score, race, age, sex, age_cat,
             juv_fel_count, juv_misd_count, priors_count14, c_charge_degree) = 1
