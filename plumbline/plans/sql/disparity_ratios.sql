-- uses: group_confusion
WITH rates AS (
    SELECT run_id, race, n, (tp + fn) / n AS base_rate, (tp + fp) / n AS flag_rate,
           fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr,
           tp / nullif(tp + fp, 0) AS ppv
    FROM group_confusion
)
SELECT run_id, a.race, b.race AS other_race, a.n, b.n AS other_n,
       a.base_rate / nullif(b.base_rate, 0) AS base_rate_ratio,
       a.flag_rate / nullif(b.flag_rate, 0) AS flag_rate_ratio,
       a.fpr / nullif(b.fpr, 0) AS fpr_ratio,
       a.fnr / nullif(b.fnr, 0) AS fnr_ratio,
       a.ppv / nullif(b.ppv, 0) AS precision_ratio
FROM rates AS a JOIN rates AS b USING (run_id)
WHERE a.race <> b.race
