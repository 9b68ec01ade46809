-- uses: csv_values
SELECT bigints[1] AS id, bigints[2] AS court_id, dates[3] AS screening_date, fields[4] AS sex,
       ints[5] AS age, fields[6] AS age_cat, fields[7] AS race, ints[8] AS juv_fel_count,
       ints[9] AS juv_misd_count, fields[10] AS c_case_number, fields[11] AS c_charge_degree,
       fields[12] AS c_charge_desc, fields[13] AS score_text, ints[14] AS v_decile_score,
       ints[15] AS priors_count14, doubles[16] AS r_days_from_arrest, dates[17] AS r_jail_out,
       fields[18] AS violent_recid, ints[19] AS is_violent_recid, ints[20] AS priors_count19
FROM csv_values
