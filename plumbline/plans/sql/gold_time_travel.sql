-- uses: valid_records
WITH silver AS (
    SELECT *
    FROM (VALUES (1, TIMESTAMP '2023-01-01'), (2, TIMESTAMP '2024-01-01'), (3, 'infinity'),
                 (4, TIMESTAMP '2024-01-01')) AS versions(version_no, due)
    JOIN valid_records ON received_at < due
    QUALIFY row_number() OVER (
        PARTITION BY version_no, id
        ORDER BY is_violent_recid, v_decile_score, race, age, sex, age_cat,
                 juv_fel_count, juv_misd_count, priors_count14, c_charge_degree) = 1
), gold AS (
    SELECT version_no, id, struct_pack(
        is_violent_recid, v_decile_score, race, age, priors_count14, juv_fel_count, juv_misd_count,
        is_juvenile_offender := if(juv_fel_count::BIGINT + juv_misd_count > 0, 1, 0),
        prior_crime_density := priors_count14 / greatest(least(age::BIGINT - 18, 14), 1),
        high_prior_count := if(priors_count14 > 3, 1, 0),
        charge_severity_score := CASE c_charge_degree WHEN 'F' THEN 2 WHEN 'M' THEN 1 ELSE 0 END,
        sex_binary := if(sex = 'Male', 1, 0)) AS content
    FROM silver
)
SELECT version_no, id,
       CASE WHEN older IS NULL THEN 'inserted' WHEN content IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       unnest(coalesce(content, older))
FROM gold
FULL JOIN (SELECT version_no + 1 AS version_no, id, content AS older FROM gold WHERE version_no < 4)
    USING (version_no, id)
WHERE content IS DISTINCT FROM older
