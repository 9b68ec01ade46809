SELECT id, report_id, is_violent_recid AS outcome
FROM outcome_reports
WHERE is_violent_recid IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1
