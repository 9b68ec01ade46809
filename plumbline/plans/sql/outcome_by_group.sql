SELECT race, count(is_violent_recid) AS n,
       round_even(1000 * sum(is_violent_recid) / nullif(n, 0), 0) / 1000 AS reoffense_rate,
       coalesce(sum(is_violent_recid), 0)::BIGINT AS total_reoffended,
       row_number() OVER (ORDER BY sum(is_violent_recid) / nullif(n, 0) DESC, race)::INT AS rank_no
FROM screenings
WHERE race IS NOT NULL
GROUP BY race
