-- uses: valid_records
WITH copies AS (
    SELECT id, received_at < TIMESTAMP '2023-07-01' AS early,
           struct_pack(is_violent_recid, v_decile_score, race, age, sex, age_cat,
                       juv_fel_count, juv_misd_count, priors_count14, c_charge_degree) AS version,
           row_number() OVER (
               PARTITION BY id
               ORDER BY received_at DESC, is_violent_recid, v_decile_score, race, age, sex, age_cat,
                        juv_fel_count, juv_misd_count, priors_count14, c_charge_degree) AS place
    FROM valid_records
), cases AS (
    SELECT id, arg_min(version, place) AS merged, arg_min(version, place) FILTER (early) AS at_first
    FROM copies
    GROUP BY id
)
SELECT id, unnest(merged),
       CASE WHEN at_first IS NULL THEN 'inserted'
            WHEN at_first IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM cases
