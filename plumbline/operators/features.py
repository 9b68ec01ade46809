"""Feature engineering: build Gold from Silver, and model input from Gold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from plumbline.functions.features import (
    any_count_flag,
    binary_encode,
    clamped_rate,
    ordinal_encode,
    threshold_flag,
)
from plumbline.schema import FEATURES, GOLD_COLUMNS, GROUP, ID, LABEL, OUTCOME, PRIORS

# Density is prior charges per year since age 18, with a cap of 14. More than 3 priors is high.
ADULT_AGE = 18
DENSITY_CAP = 14
HIGH_PRIORS_THRESHOLD = 3

# Ordinal encodings of charge severity, for court record codes and for intake form labels.
RECORD_SEVERITY = {"F": 2, "M": 1}
FORM_SEVERITY = {"Felony": 2, "Misdemeanor": 1}

_FORM_FIELDS = {
    "juv_fel": "juv_fel_count",
    "juv_mis": "juv_misd_count",
    "charge": "c_charge_degree",
}


def history_features(density_cap: int | None = DENSITY_CAP) -> dict[str, Column]:
    """Return the three features derived from age, prior charges and juvenile counts."""
    return {
        "is_juvenile_offender": any_count_flag("juv_fel_count", "juv_misd_count"),
        "prior_crime_density": clamped_rate(PRIORS, "age", ADULT_AGE, density_cap),
        "high_prior_count": threshold_flag(PRIORS, HIGH_PRIORS_THRESHOLD),
    }


def engineered_features(
    density_cap: int | None = DENSITY_CAP,
    severity_map: Mapping[str, int] = RECORD_SEVERITY,
) -> dict[str, Column]:
    """Return all five engineered feature expressions, keyed by column name."""
    return {
        **history_features(density_cap),
        "charge_severity_score": ordinal_encode("c_charge_degree", severity_map),
        "sex_binary": binary_encode("sex", "Male"),
    }


def to_gold(silver_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build Gold by adding features to every Silver row, in one projection with no shuffle."""
    return silver_df.withColumns(engineered_features()).select(
        *GOLD_COLUMNS, *extra_columns
    )


def with_form_features(
    forms_df: DataFrame, density_cap: int | None = None
) -> DataFrame:
    """Derive the nine features from intake forms. Unlike Gold, density is uncapped by default."""
    features = engineered_features(density_cap, FORM_SEVERITY)
    return forms_df.withColumnsRenamed(_FORM_FIELDS).withColumns(features)


def to_model_rows(
    gold_df: DataFrame,
    extra_columns: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select Gold rows with a binary label and no null features. No values are imputed."""
    return gold_df.filter(_is_usable(features)).selectExpr(
        ID,
        f"{OUTCOME} AS {LABEL}",
        GROUP,
        *[f"double({name}) AS {name}" for name in features],
        *extra_columns,
    )


def count_excluded_rows(
    gold_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row counting all Gold rows, those usable as model input and those excluded."""
    counts_df = gold_df.agg(
        count("*").alias("gold_rows"),
        count_if(_is_usable(features)).alias("model_rows"),
    )
    return counts_df.withColumn("left_out", expr("gold_rows - model_rows"))


def to_cells(
    df: DataFrame,
    keys: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Count `positives` and `negatives` per cell (distinct feature vector) within `keys`.

    Rows with identical features are indistinguishable to a model, so fitting or scoring cells
    weighted by their counts is exact. The features are low-cardinality (ages, counts and flags), so
    there are far fewer cells than rows, which makes every downstream pass cheaper.
    """
    return df.groupBy(*keys, *features).agg(
        expr(f"count_if({label} = 1) AS positives"),
        expr(f"count_if({label} = 0) AS negatives"),
    )


def _is_usable(features: Sequence[str]) -> Column:
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in features)
    return expr(f"{OUTCOME} IN (0, 1) AND {not_null_sql}")
