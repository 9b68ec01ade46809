-- uses: gold_features
SELECT id, juv_fel_count, juv_misd_count, is_juvenile_offender FROM gold_features
