-- uses: valid_records, silver_upsert, served_terms
WITH cases AS (
    SELECT *
    FROM (VALUES (true, TIMESTAMP '2023-07-01'), (false, 'infinity')) AS states(is_old, due)
    JOIN valid_records ON received_at < due
    QUALIFY row_number() OVER (
        PARTITION BY is_old, id
        ORDER BY received_at DESC, is_violent_recid, v_decile_score, race, age, sex, age_cat,
                 juv_fel_count, juv_misd_count, priors_count14, c_charge_degree) = 1
), vectors AS (
    SELECT is_old, id, [
        age, priors_count14, juv_fel_count, juv_misd_count,
        if(juv_fel_count::BIGINT + juv_misd_count > 0, 1, 0),
        priors_count14 / greatest(least(age::BIGINT - 18, 14), 1),
        if(priors_count14 > 3, 1, 0),
        CASE c_charge_degree WHEN 'F' THEN 2 WHEN 'M' THEN 1 ELSE 0 END,
        if(sex = 'Male', 1, 0)] AS x
    FROM cases
    WHERE is_violent_recid IN (0, 1) AND list_count(x) = 9
), scores AS (
    SELECT is_old, id, 1 / (1 + exp(-intercept - sum(coef * (x[place] - mean) / scale))) AS p
    FROM vectors, served_terms
    GROUP BY is_old, id, intercept
)
SELECT id, race, change_kind,
       max(p) FILTER (is_old) AS old_probability, max(p) FILTER (NOT is_old) AS probability,
       coalesce((old_probability >= 0.5) <> (probability >= 0.5), false) AS flipped
FROM silver_upsert LEFT JOIN scores USING (id)
GROUP BY id, race, change_kind
