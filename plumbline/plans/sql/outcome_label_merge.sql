-- uses: gold_features, latest_reports
SELECT id, gold.is_violent_recid AS old_label,
       coalesce(outcome, gold.is_violent_recid) AS is_violent_recid, report_id,
       coalesce(outcome <> gold.is_violent_recid, false) AS changed
FROM gold_features AS gold LEFT JOIN latest_reports USING (id)
