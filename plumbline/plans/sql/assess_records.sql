-- uses: form_contributions
WITH scored AS (
    SELECT form_id, intercept, 1 / (1 + exp(-intercept - sum(phi))) AS probability,
           list(phi ORDER BY place) AS phis
    FROM form_contributions
    GROUP BY form_id, intercept
)
SELECT form_id, probability, printf('%.1f%%', 100 * probability) AS risk_percent,
       (probability >= 0.5)::INT AS prediction,
       if(probability >= 0.5, 'HIGH RISK', 'LOW RISK') AS risk_label, intercept AS base_value,
       phis[1] AS phi_age, phis[2] AS phi_priors_count14, phis[3] AS phi_juv_fel_count,
       phis[4] AS phi_juv_misd_count, phis[5] AS phi_is_juvenile_offender,
       phis[6] AS phi_prior_crime_density, phis[7] AS phi_high_prior_count,
       phis[8] AS phi_charge_severity_score, phis[9] AS phi_sex_binary
FROM scored
