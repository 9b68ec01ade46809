-- uses: assemble_features
UNPIVOT assemble_features ON COLUMNS(* EXCLUDE (id, label, race)) INTO NAME feature VALUE x
