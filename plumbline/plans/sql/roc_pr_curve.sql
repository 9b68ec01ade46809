-- uses: usable_predictions
SELECT DISTINCT run_id, y_prob AS threshold,
       (sum(y_true) OVER flagged)::BIGINT AS tp, (sum(1 - y_true) OVER flagged)::BIGINT AS fp,
       coalesce(tp / nullif(sum(y_true) OVER run, 0), 0) AS tpr,
       coalesce(fp / nullif(sum(1 - y_true) OVER run, 0), 0) AS fpr,
       tp / (tp + fp) AS precision_score
FROM usable_predictions
WINDOW run AS (PARTITION BY run_id), flagged AS (PARTITION BY run_id ORDER BY y_prob DESC)
