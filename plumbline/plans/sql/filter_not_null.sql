SELECT * FROM screenings WHERE is_violent_recid IS NOT NULL
