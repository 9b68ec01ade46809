SELECT * FROM screenings WHERE v_decile_score BETWEEN 1 AND 10
