-- uses: model_values, stratified_split, train_moments
PIVOT (
    SELECT id, split, 'z_' || feature AS name, (x - train_mean) / train_scale AS z
    FROM model_values JOIN stratified_split USING (id) JOIN train_moments USING (feature))
ON name IN ('z_age', 'z_priors_count14', 'z_juv_fel_count', 'z_juv_misd_count',
            'z_is_juvenile_offender', 'z_prior_crime_density', 'z_high_prior_count',
            'z_charge_severity_score', 'z_sex_binary')
USING first(z)
