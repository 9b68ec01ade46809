WITH loads AS (
    SELECT load_no, count(id) AS records,
           count(DISTINCT id) FILTER (
               is_violent_recid IS NOT NULL AND v_decile_score BETWEEN 1 AND 10) AS cases
    FROM (VALUES (1, TIMESTAMP '2023-01-01'), (2, TIMESTAMP '2024-01-01'), (3, 'infinity'))
        AS refreshes(load_no, due)
    LEFT JOIN screenings ON received_at < due
    GROUP BY load_no
), writes AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS layer, load_no,
           unnest([records, cases, cases]) AS row_count
    FROM loads
)
SELECT layer, load_no, 'overwrite' AS write_mode, row_count,
       lag(row_count, 1, 0) OVER (PARTITION BY layer ORDER BY load_no) AS replaced_rows
FROM writes
