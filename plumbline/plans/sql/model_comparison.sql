-- uses: roc_auc, binary_f1
SELECT run_id, model_type, params, coalesce(positives + negatives, 0) AS n, overall.roc_auc, f1,
       row_number() OVER (ORDER BY overall.roc_auc DESC, run_id)::INT AS rank_no
FROM model_runs
LEFT JOIN (SELECT * FROM roc_auc WHERE scope = 'all') AS overall USING (run_id)
LEFT JOIN binary_f1 USING (run_id)
