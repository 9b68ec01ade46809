SELECT *
FROM screenings
WHERE is_violent_recid IS NOT NULL AND v_decile_score BETWEEN 1 AND 10
