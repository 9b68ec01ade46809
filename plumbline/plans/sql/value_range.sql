SELECT min(v_decile_score) AS min_score, max(v_decile_score) AS max_score FROM screenings
