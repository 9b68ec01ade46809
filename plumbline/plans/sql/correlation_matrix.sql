-- uses: numeric_values
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS r
FROM numeric_values AS a JOIN numeric_values AS b USING (row_no)
GROUP BY ALL
