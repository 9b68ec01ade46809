-- uses: csv_values
WITH checked AS (
    SELECT *, CASE
        WHEN len(fields) <> 20 THEN NULL
        WHEN fields[1] IS NOT NULL AND bigints[1] IS NULL THEN 'id'
        WHEN fields[2] IS NOT NULL AND bigints[2] IS NULL THEN 'court_id'
        WHEN fields[3] IS NOT NULL AND dates[3] IS NULL THEN 'screening_date'
        WHEN fields[5] IS NOT NULL AND ints[5] IS NULL THEN 'age'
        WHEN fields[8] IS NOT NULL AND ints[8] IS NULL THEN 'juv_fel_count'
        WHEN fields[9] IS NOT NULL AND ints[9] IS NULL THEN 'juv_misd_count'
        WHEN fields[14] IS NOT NULL AND ints[14] IS NULL THEN 'v_decile_score'
        WHEN fields[15] IS NOT NULL AND ints[15] IS NULL THEN 'priors_count14'
        WHEN fields[16] IS NOT NULL AND doubles[16] IS NULL THEN 'r_days_from_arrest'
        WHEN fields[17] IS NOT NULL AND dates[17] IS NULL THEN 'r_jail_out'
        WHEN fields[19] IS NOT NULL AND ints[19] IS NULL THEN 'is_violent_recid'
        WHEN fields[20] IS NOT NULL AND ints[20] IS NULL THEN 'priors_count19'
        END AS bad_column
    FROM csv_values
)
SELECT file_id, line_no,
       CASE WHEN len(fields) < 20 THEN 'too_few_fields'
            WHEN len(fields) > 20 THEN 'too_many_fields'
            ELSE 'bad_value' END AS reason,
       bad_column, line_text
FROM checked
WHERE len(fields) <> 20 OR bad_column IS NOT NULL
