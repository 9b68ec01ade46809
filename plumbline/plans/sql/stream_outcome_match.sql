SELECT DISTINCT report_id, screening_date, v_decile_score, id, reports.is_violent_recid AS outcome,
       (reported_at::DATE - screening_date)::INT AS days_after
FROM outcome_reports AS reports JOIN screenings USING (id)
WHERE outcome IN (0, 1) AND v_decile_score BETWEEN 1 AND 10 AND days_after BETWEEN 0 AND 730
