SELECT row_no,
       unnest(['age', 'juv_fel_count', 'juv_misd_count', 'priors_count14', 'v_decile_score',
               'is_violent_recid']) AS column_name,
       unnest([age, juv_fel_count, juv_misd_count, priors_count14, v_decile_score,
               is_violent_recid])::DOUBLE AS x
FROM (SELECT *, row_number() OVER () AS row_no FROM screenings)
