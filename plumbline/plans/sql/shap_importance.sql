-- uses: holdout_contributions
SELECT run_id, feature, avg(abs(phi)) AS mean_abs_phi, min(phi) AS min_phi, max(phi) AS max_phi,
       row_number() OVER (PARTITION BY run_id ORDER BY mean_abs_phi DESC, feature)::INT AS rank_no
FROM holdout_contributions
GROUP BY run_id, feature
