WITH present AS (
    SELECT * REPLACE (if(isnan(r_days_from_arrest), NULL, r_days_from_arrest) AS r_days_from_arrest)
    FROM screenings
), missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM present)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT column_name, missing_count,
       round_even(10000 * missing_count / (SELECT count(*) FROM screenings), 0) / 100
           AS missing_pct,
       row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS rank_no
FROM missing
WHERE missing_count > 0
