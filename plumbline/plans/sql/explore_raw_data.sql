-- uses: table_profile, positive_rate, missing_profile, outcome_by_group, baseline_fpr, correlation_matrix
SELECT 'shape' AS section, 'rows' AS item, max(n_rows)::DOUBLE AS figure FROM table_profile
UNION ALL SELECT 'shape', 'columns', count(*) FROM table_profile
UNION ALL SELECT 'label', 'positive_pct', 100 * positives / nullif(n, 0) FROM positive_rate
UNION ALL SELECT 'missing', column_name, missing_count FROM missing_profile
UNION ALL SELECT 'outcome_rate', race, total_reoffended / nullif(n, 0) FROM outcome_by_group
UNION ALL SELECT 'baseline_fpr', race, coalesce(fp / nullif(negatives, 0), 0) FROM baseline_fpr
UNION ALL SELECT 'label_correlation', column_a, r FROM correlation_matrix
          WHERE column_b = 'is_violent_recid' AND column_a <> column_b
