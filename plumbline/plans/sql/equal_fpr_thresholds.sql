-- uses: usable_predictions
WITH candidates AS (
    SELECT run_id, race, y_true,
           (sum(1 - y_true) OVER members)::BIGINT AS negatives,
           (sum(y_true) OVER members)::BIGINT AS positives,
           y_prob AS threshold,
           (negatives - sum(1 - y_true) OVER cleared)::BIGINT AS fp,
           (sum(y_true) OVER cleared)::BIGINT AS fn
    FROM usable_predictions
    WINDOW members AS (PARTITION BY run_id, race),
           cleared AS (PARTITION BY run_id, race ORDER BY y_prob)
)
SELECT * EXCLUDE (y_true), fp / negatives AS fpr, fn / greatest(positives, 1) AS fnr
FROM candidates
WHERE y_true = 0 AND 5 * fp <= negatives
QUALIFY row_number() OVER (PARTITION BY run_id, race ORDER BY threshold) = 1
