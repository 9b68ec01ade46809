"""Column names, table schemas and constants for the screening data.

Operators use these only as defaults, so they also work on tables with other schemas.
"""

ID = "id"
COURT = "court_id"
GROUP = "race"
OUTCOME = "is_violent_recid"
BASELINE = "v_decile_score"
PRIORS = "priors_count14"

RUN = "run_id"
LABEL = "label"
PROBABILITY = "probability"
# Columns holding the counts of label 1 and label 0 in aggregated rows.
CLASS_COUNT_COLUMNS = ("positives", "negatives")

# The baseline is an external tool's score from 1 to 10, where 5 or above is high risk.
BASELINE_RANGE = (1, 10)
BASELINE_CUTOFF = 5

DECISION_THRESHOLD = 0.5
SEED = 42

# Source CSV schema. The header contains priors_count twice, at positions 14 and 19.
EXPORT_TYPES = {
    "id": "bigint",
    "court_id": "bigint",
    "screening_date": "date",
    "sex": "string",
    "age": "int",
    "age_cat": "string",
    "race": "string",
    "juv_fel_count": "int",
    "juv_misd_count": "int",
    "c_case_number": "string",
    "c_charge_degree": "string",
    "c_charge_desc": "string",
    "score_text": "string",
    "v_decile_score": "int",
    "priors_count14": "int",
    "r_days_from_arrest": "double",
    "r_jail_out": "date",
    "violent_recid": "string",
    "is_violent_recid": "int",
    "priors_count19": "int",
}

# Silver schema. The order of the value columns is also the tie-break order for deduplication.
SILVER_TYPES = {
    "id": "bigint",
    "is_violent_recid": "int",
    "v_decile_score": "int",
    "race": "string",
    "age": "int",
    "sex": "string",
    "age_cat": "string",
    "juv_fel_count": "int",
    "juv_misd_count": "int",
    "priors_count14": "int",
    "c_charge_degree": "string",
}
SILVER_VALUE_COLUMNS = tuple(name for name in SILVER_TYPES if name != ID)

# Model features, in input order. The protected group and the baseline score are never included.
FEATURES = (
    "age",
    "priors_count14",
    "juv_fel_count",
    "juv_misd_count",
    "is_juvenile_offender",
    "prior_crime_density",
    "high_prior_count",
    "charge_severity_score",
    "sex_binary",
)
GOLD_COLUMNS = (ID, OUTCOME, BASELINE, GROUP, *FEATURES)
