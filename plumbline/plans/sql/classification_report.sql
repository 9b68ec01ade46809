-- uses: usable_predictions
WITH counts AS (
    SELECT run_id, class, count(*) FILTER (y_true = class) AS support,
           count(*) FILTER (y_pred = class) AS predicted,
           count(*) FILTER (y_true = class AND y_pred = class) AS correct
    FROM (SELECT *, (y_prob > 0.5)::INT AS y_pred, unnest([0, 1]) AS class FROM usable_predictions)
    GROUP BY run_id, class
), classes AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r, 2 * correct / (predicted + support) AS f
    FROM counts
    WHERE predicted + support > 0
)
SELECT run_id, class::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score,
       support
FROM classes
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
