-- uses: numeric_values
WITH spans AS (
    SELECT column_name,
           if(min(x) = max(x), min(x) - 0.5, min(x)) AS a,
           if(min(x) = max(x), max(x) + 0.5, max(x)) AS b
    FROM numeric_values
    WHERE x IS NOT NULL AND column_name <> 'is_violent_recid'
    GROUP BY column_name
), bins AS (
    SELECT column_name, bin_no, a + bin_no * ((b - a) / 30) AS lo,
           if(bin_no = 29, b, a + (bin_no + 1) * ((b - a) / 30)) AS hi
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM spans)
)
SELECT bins.column_name, bin_no, lo, hi, count(x) AS n
FROM bins LEFT JOIN numeric_values AS v
    ON v.column_name = bins.column_name AND x >= lo AND (x < hi OR bin_no = 29)
GROUP BY ALL
