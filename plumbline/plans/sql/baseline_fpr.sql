SELECT race, count(*) FILTER (is_violent_recid = 0) AS negatives,
       count(*) FILTER (is_violent_recid = 0 AND v_decile_score >= 5) AS fp,
       round_even(1000 * fp / greatest(negatives, 1), 0) / 1000 AS fpr,
       row_number() OVER (ORDER BY fp / greatest(negatives, 1) DESC, race)::INT AS rank_no
FROM screenings
WHERE race IS NOT NULL
GROUP BY race
