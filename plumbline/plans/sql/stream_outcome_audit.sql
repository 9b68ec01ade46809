-- uses: silver_clean, latest_reports
SELECT race, count(*) AS n,
       count(*) FILTER (outcome = 0 AND v_decile_score < 5) AS tn,
       count(*) FILTER (outcome = 0 AND v_decile_score >= 5) AS fp,
       count(*) FILTER (outcome = 1 AND v_decile_score < 5) AS fn,
       count(*) FILTER (outcome = 1 AND v_decile_score >= 5) AS tp,
       round_even(1000 * fp / greatest(fp + tn, 1), 0) / 1000 AS fpr,
       round_even(1000 * fn / greatest(fn + tp, 1), 0) / 1000 AS fnr
FROM silver_clean JOIN latest_reports USING (id)
GROUP BY race
