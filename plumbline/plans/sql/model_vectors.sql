-- uses: assemble_features
SELECT id, label, race,
       [age, priors_count14, juv_fel_count, juv_misd_count, is_juvenile_offender,
        prior_crime_density, high_prior_count, charge_severity_score, sex_binary] AS x
FROM assemble_features
