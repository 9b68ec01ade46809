-- uses: csv_values
SELECT fields[1] AS id, fields[15] AS priors_count14, fields[20] AS priors_count19
FROM csv_values
