-- uses: model_terms
SELECT * FROM model_terms WHERE run_id = 'linear_live'
