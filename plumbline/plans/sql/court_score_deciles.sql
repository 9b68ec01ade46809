-- uses: score_saved_model, case_courts, silver_clean
SELECT id, court_id, v_decile_score, probability,
       (1 + 10 * (rank() OVER (ORDER BY round(margin, 9)) - 1) // count(*) OVER ())::INT
           AS overall_decile,
       (1 + 10 * (rank() OVER (PARTITION BY court_id ORDER BY round(margin, 9)) - 1)
               // count(*) OVER (PARTITION BY court_id))::INT AS court_decile
FROM score_saved_model JOIN case_courts USING (id) JOIN silver_clean USING (id)
WHERE run_id = 'linear_live'
