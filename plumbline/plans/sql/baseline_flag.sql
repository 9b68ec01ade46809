SELECT id, v_decile_score, CASE WHEN v_decile_score >= 5 THEN 1 ELSE 0 END AS baseline_flag
FROM screenings
