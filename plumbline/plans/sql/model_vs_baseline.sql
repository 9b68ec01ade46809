-- uses: paired_scores
WITH counts AS (
    SELECT run_id, race, count(*) AS n,
           greatest(count(*) FILTER (y_true = 0), 1) AS negatives,
           greatest(count(*) FILTER (y_true = 1), 1) AS positives,
           count(*) FILTER (y_true = 0 AND y_prob > 0.5) AS model_fp,
           count(*) FILTER (y_true = 1 AND y_prob <= 0.5) AS model_fn,
           count(*) FILTER (y_true = 0 AND v_decile_score >= 5) AS baseline_fp,
           count(*) FILTER (y_true = 1 AND v_decile_score < 5) AS baseline_fn,
           count(*) FILTER (y_prob > 0.5 AND v_decile_score < 5) AS only_model,
           count(*) FILTER (y_prob <= 0.5 AND v_decile_score >= 5) AS only_baseline
    FROM paired_scores
    GROUP BY run_id, race
)
SELECT run_id, race, n,
       round_even(1000 * model_fp / negatives, 0) / 1000 AS model_fpr,
       round_even(1000 * model_fn / positives, 0) / 1000 AS model_fnr,
       round_even(1000 * baseline_fp / negatives, 0) / 1000 AS baseline_fpr,
       round_even(1000 * baseline_fn / positives, 0) / 1000 AS baseline_fnr,
       only_model, only_baseline
FROM counts
