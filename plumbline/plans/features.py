"""Jobs that return an engineered feature with its inputs, to verify its definition on real data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions import decisions
from plumbline.operators.features import engineered_features, with_form_features
from plumbline.plans import inputs
from plumbline.schema import BASELINE, FEATURES, ID, PRIORS


def any_count_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cases with at least one juvenile charge."""
    count_cols = ["juv_fel_count", "juv_misd_count"]
    return _load_feature_with_inputs(
        spark, data_dir, "is_juvenile_offender", count_cols
    )


def clamped_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's prior charges per adult year, with years clamped to [1, 14]."""
    return _load_feature_with_inputs(
        spark, data_dir, "prior_crime_density", ["age", PRIORS]
    )


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cases with more than three prior charges."""
    return _load_feature_with_inputs(spark, data_dir, "high_prior_count", [PRIORS])


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each case's charge severity: 2 for a felony, 1 for a misdemeanour, otherwise 0."""
    return _load_feature_with_inputs(
        spark, data_dir, "charge_severity_score", ["c_charge_degree"]
    )


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cases whose sex is recorded exactly as 'Male'."""
    return _load_feature_with_inputs(spark, data_dir, "sex_binary", ["sex"])


def baseline_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw records that the baseline score classifies as high risk."""
    flag = decisions.baseline_flag().alias("baseline_flag")
    return inputs.read_screenings(spark, data_dir).select(ID, BASELINE, flag)


def form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the nine model features from the six fields of each valid intake form."""
    return with_form_features(inputs.load_valid_forms(spark, data_dir)).select(
        "form_id", *FEATURES
    )


def _load_feature_with_inputs(
    spark: SparkSession, data_dir: str, feature: str, columns: Sequence[str]
) -> DataFrame:
    cases = inputs.silver(spark, data_dir, columns)
    return cases.withColumn(feature, engineered_features()[feature])
