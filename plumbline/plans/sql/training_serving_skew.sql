-- uses: form_features, served_terms, assess_records
WITH capped_forms AS (
    SELECT * REPLACE (priors_count14 / greatest(least(age - 18, 14), 1) AS prior_crime_density)
    FROM form_features
), rescored AS (
    SELECT form_id, 1 / (1 + exp(-intercept - sum(coef * (x - mean) / scale))) AS capped
    FROM (UNPIVOT capped_forms ON COLUMNS(* EXCLUDE (form_id)) INTO NAME feature VALUE x)
    JOIN served_terms USING (feature)
    GROUP BY form_id, intercept
)
SELECT sent.age, count(*) AS forms,
       count(*) FILTER (sent.prior_crime_density <> capped_forms.prior_crime_density) AS differing,
       count(*) FILTER ((probability >= 0.5) <> (capped >= 0.5)) AS flipped,
       avg(abs(probability - capped)) AS mean_gap, max(abs(probability - capped)) AS max_gap
FROM form_features AS sent
JOIN capped_forms USING (form_id)
JOIN assess_records USING (form_id)
JOIN rescored USING (form_id)
GROUP BY sent.age
