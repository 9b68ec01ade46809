-- uses: csv_lines, csv_values
WITH header AS (
    SELECT DISTINCT generate_subscripts(fields, 1) - 1 AS column_no, unnest(fields) AS header_name
    FROM csv_lines
    WHERE line_no = 0
), cells AS (
    SELECT generate_subscripts(fields, 1) - 1 AS column_no, unnest(fields) AS field,
           unnest(ints) AS as_int, unnest(bigints) AS as_bigint,
           unnest(doubles) AS as_double, unnest(dates) AS as_date
    FROM csv_values
)
SELECT column_no::INT AS column_no, header_name,
       if(count(*) OVER (PARTITION BY header_name) > 1, header_name || column_no, header_name)
           AS column_name,
       CASE count(field)
           WHEN 0 THEN 'string'
           WHEN count(as_int) THEN 'int'
           WHEN count(as_bigint) THEN 'bigint'
           WHEN count(as_double) THEN 'double'
           WHEN count(as_date) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(field) AS filled
FROM header LEFT JOIN cells USING (column_no)
GROUP BY column_no, header_name
