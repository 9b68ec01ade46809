-- uses: score_saved_model, stratified_split
WITH background AS (
    SELECT run_id, margin
    FROM score_saved_model JOIN stratified_split USING (id)
    WHERE split = 'train'
)
SELECT run_id, count(margin) AS background_rows, avg(margin) AS base_value,
       1 / (1 + exp(-base_value)) AS base_probability
FROM saved_models LEFT JOIN background USING (run_id)
GROUP BY run_id
