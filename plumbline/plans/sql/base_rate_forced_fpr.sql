-- uses: group_confusion
WITH overall AS (
    SELECT run_id, sum(tp) / nullif(sum(tp + fp), 0) AS ppv,
           sum(fn) / nullif(sum(tp + fn), 0) AS fnr
    FROM group_confusion
    GROUP BY run_id
)
SELECT run_id, race, n, (tp + fn) / n AS base_rate, fp / nullif(fp + tn, 0) AS fpr,
       base_rate / nullif(1 - base_rate, 0) * (1 - ppv) / nullif(ppv, 0) * (1 - fnr) AS forced_fpr
FROM group_confusion JOIN overall USING (run_id)
