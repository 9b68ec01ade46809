SELECT count(*) AS n, count(*) FILTER (is_violent_recid = 1) AS positives,
       round_even(1000 * positives / nullif(n, 0), 0) / 10 AS positive_pct
FROM screenings
