-- uses: silver_clean, case_courts
WITH counts AS (
    SELECT court_id, race, count(*) AS negatives, count(*) FILTER (v_decile_score >= 5) AS fp,
           sum(negatives) OVER court AS court_negatives, sum(fp) OVER court AS court_fp,
           court_fp / court_negatives AS p
    FROM silver_clean JOIN case_courts USING (id)
    WHERE is_violent_recid = 0
    GROUP BY court_id, race
    WINDOW court AS (PARTITION BY court_id)
)
SELECT court_id, race, negatives, fp / negatives AS fpr,
       (court_negatives - negatives)::BIGINT AS rest_negatives,
       (court_fp - fp) / nullif(rest_negatives, 0) AS rest_fpr,
       CASE WHEN rest_negatives > 0 AND p > 0 AND p < 1
            THEN (fpr - rest_fpr) / sqrt(p * (1 - p) * (1 / negatives + 1 / rest_negatives))
            END AS z
FROM counts
