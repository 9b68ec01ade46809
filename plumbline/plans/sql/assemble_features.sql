-- uses: gold_features
SELECT id, is_violent_recid AS label, race,
       COLUMNS(* EXCLUDE (id, is_violent_recid, v_decile_score, race))::DOUBLE
FROM gold_features
WHERE is_violent_recid IN (0, 1)
  AND COLUMNS(* EXCLUDE (id, is_violent_recid, v_decile_score, race)) IS NOT NULL
