-- uses: group_confusion
SELECT *, round_even(1000 * fp / greatest(fp + tn, 1), 0) / 1000 AS fpr,
       round_even(1000 * fn / greatest(fn + tp, 1), 0) / 1000 AS fnr,
       row_number() OVER (PARTITION BY run_id ORDER BY fpr DESC, race)::INT AS rank_no
FROM group_confusion
