-- uses: valid_records, silver_clean
WITH counts AS (
    SELECT count(*) AS bronze_rows,
           (SELECT count(*) FROM silver_clean) AS silver_rows,
           count(*) FILTER (is_violent_recid IS NULL) AS no_label,
           count(is_violent_recid) FILTER (coalesce(v_decile_score, 0) NOT BETWEEN 1 AND 10)
               AS bad_score,
           (SELECT count(*) - count(DISTINCT id) FROM valid_records) AS duplicates
    FROM screenings
)
SELECT bronze_rows, silver_rows, bronze_rows - silver_rows AS dropped_rows,
       round_even(1000 * dropped_rows / nullif(bronze_rows, 0), 0) / 10 AS dropped_pct,
       no_label, bad_score, duplicates
FROM counts
