-- uses: paired_scores
WITH ranked AS (
    SELECT run_id, y_true,
           count(*) OVER (PARTITION BY run_id) - count(*) OVER (PARTITION BY run_id, y_true)
               AS others,
           (rank() OVER m + count(*) OVER m - rank() OVER own_m - count(*) OVER own_m) / 2 AS model,
           (rank() OVER b + count(*) OVER b - rank() OVER own_b - count(*) OVER own_b) / 2
               AS baseline
    FROM paired_scores
    WINDOW m AS (PARTITION BY run_id ORDER BY y_prob),
           own_m AS (PARTITION BY run_id, y_true ORDER BY y_prob),
           b AS (PARTITION BY run_id ORDER BY v_decile_score),
           own_b AS (PARTITION BY run_id, y_true ORDER BY v_decile_score)
), classes AS (
    SELECT run_id, y_true, count(*) AS n, avg(model / others) AS model_auc,
           avg(baseline / others) AS baseline_auc, var_samp((model - baseline) / others) AS variance
    FROM ranked
    WHERE others >= 2
    GROUP BY run_id, y_true
)
SELECT run_id, p.n AS positives, q.n AS negatives, p.model_auc, p.baseline_auc,
       sqrt(p.variance / p.n + q.variance / q.n) AS std_error,
       (p.model_auc - p.baseline_auc) / nullif(std_error, 0) AS z
FROM classes AS p JOIN classes AS q USING (run_id)
WHERE p.y_true = 1 AND q.y_true = 0
