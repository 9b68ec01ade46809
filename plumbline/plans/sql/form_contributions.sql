-- uses: form_features, served_terms
SELECT form_id, intercept, place, coef * (x - mean) / scale + 0 AS phi
FROM (UNPIVOT form_features ON COLUMNS(* EXCLUDE (form_id)) INTO NAME feature VALUE x)
JOIN served_terms USING (feature)
