SELECT 'bronze' AS layer, 1 AS load_no, 'overwrite' AS write_mode,
       count(*) AS row_count, 0::BIGINT AS replaced_rows
FROM screenings
