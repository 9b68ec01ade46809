-- uses: intersectional_error_rates
SELECT race, n, tn, fp, fn, tp, fpr, fnr,
       row_number() OVER (ORDER BY fpr DESC, race)::INT AS rank_no
FROM intersectional_error_rates
WHERE grouped_by = 'race'
