SELECT column_name, (row_number() OVER () - 1)::INT AS column_no,
       replace(lower(column_type), 'integer', 'int').replace('varchar', 'string') AS data_type,
       (SELECT count(*) FROM screenings) AS n_rows, (count(*) OVER ())::INT AS n_columns
FROM (DESCRIBE screenings)
