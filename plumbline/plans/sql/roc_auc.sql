-- uses: usable_predictions
WITH scoped AS (
    SELECT run_id, unnest(['all', 'race']) AS scope, unnest([NULL, race]) AS race, y_true, y_prob
    FROM usable_predictions
), ranked AS (
    SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS midrank
    FROM scoped
    WINDOW scores AS (PARTITION BY run_id, scope, race ORDER BY y_prob)
)
SELECT run_id, scope, race,
       count(*) FILTER (y_true = 1) AS positives, count(*) FILTER (y_true = 0) AS negatives,
       (sum(midrank * y_true) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc
FROM ranked
GROUP BY run_id, scope, race
