-- uses: holdout_contributions
SELECT id, feature, feature_value, phi FROM holdout_contributions WHERE run_id = 'linear_live'
