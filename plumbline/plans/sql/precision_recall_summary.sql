-- uses: roc_pr_curve
WITH points AS (
    SELECT *, max(tp) OVER (PARTITION BY run_id) AS positives,
           tpr - lag(tpr, 1, 0) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS recall_gain,
           2 * tp / (tp + fp + positives) AS f1
    FROM roc_pr_curve
)
SELECT run_id, positives, sum(precision_score * recall_gain) AS average_precision,
       max(f1) AS best_f1,
       first(threshold ORDER BY f1 DESC, threshold DESC) AS best_threshold,
       first(tp + fp ORDER BY f1 DESC, threshold DESC) AS flagged
FROM points
WHERE positives > 0
GROUP BY run_id, positives
