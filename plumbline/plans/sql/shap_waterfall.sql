-- uses: linear_shap, shap_base_value
WITH steps AS (
    SELECT *, (row_number() OVER largest_first)::INT AS step_no,
           (SELECT base_value FROM shap_base_value WHERE run_id = 'linear_live')
               + sum(phi) OVER largest_first AS end_value
    FROM linear_shap
    WINDOW largest_first AS (PARTITION BY id ORDER BY round(abs(phi), 9) DESC, feature)
)
SELECT id, step_no, feature, feature_value, phi, end_value - phi AS start_value, end_value
FROM steps
