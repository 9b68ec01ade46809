-- uses: gold_features
SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT unnest(['age', 'priors_count14', 'prior_crime_density', 'charge_severity_score'])
               AS column_name,
           unnest([age, priors_count14, prior_crime_density, charge_severity_score]) AS x
    FROM gold_features)
GROUP BY column_name
