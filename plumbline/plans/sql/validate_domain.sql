SELECT form_id, bad_fields = '' AS is_valid, bad_fields
FROM (
    SELECT DISTINCT form_id, concat_ws(',',
        if(age BETWEEN 18 AND 70, NULL, 'age'),
        if(priors_count14 BETWEEN 0 AND 50, NULL, 'priors_count14'),
        if(juv_fel BETWEEN 0 AND 20, NULL, 'juv_fel'),
        if(juv_mis BETWEEN 0 AND 20, NULL, 'juv_mis'),
        if(charge IN ('Felony', 'Misdemeanor'), NULL, 'charge'),
        if(sex IN ('Male', 'Female'), NULL, 'sex')) AS bad_fields
    FROM intake_forms)
