-- uses: validate_domain
SELECT DISTINCT form_id, age, priors_count14, juv_fel AS juv_fel_count, juv_mis AS juv_misd_count,
       (juv_fel + juv_mis > 0)::INT AS is_juvenile_offender,
       priors_count14 / greatest(age - 18, 1) AS prior_crime_density,
       (priors_count14 > 3)::INT AS high_prior_count,
       if(charge = 'Felony', 2, 1) AS charge_severity_score,
       (sex = 'Male')::INT AS sex_binary
FROM intake_forms JOIN validate_domain USING (form_id)
WHERE is_valid
