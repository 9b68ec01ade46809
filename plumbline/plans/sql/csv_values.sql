-- uses: csv_lines
SELECT *,
       [if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS INT), NULL) FOR f IN fields] AS ints,
       [if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS BIGINT), NULL)
        FOR f IN fields] AS bigints,
       [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
        FOR f IN fields] AS doubles,
       [if(regexp_full_match(f, '\d{4}-\d\d-\d\d') AND f >= '0001', try_cast(f AS DATE), NULL)
        FOR f IN fields] AS dates
FROM csv_lines
WHERE line_no > 0
