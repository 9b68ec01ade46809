-- uses: request_values, served_terms
WITH reasons AS (
    SELECT request_id, feature, x AS feature_value, coef * (x - mean) / scale + 0 AS phi
    FROM request_values JOIN served_terms USING (feature)
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(abs(phi), 9) DESC, feature)::INT
           AS rank_no,
       feature, feature_value, phi,
       CASE sign(phi) WHEN 1 THEN 'raises' WHEN -1 THEN 'lowers' ELSE 'none' END AS direction
FROM reasons
QUALIFY rank_no <= 3
