"""Monitoring of a served model for feature drift and training-serving skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    to_date,
)

from plumbline.functions.decisions import risk_decision
from plumbline.models.linear import LinearModel
from plumbline.operators.calibration import decile_edges, value_counts
from plumbline.operators.features import history_features, with_form_features
from plumbline.schema import COURT, FEATURES, PROBABILITY
from plumbline.sources.workspace import materialize

# A submitted feature is a mismatch if it differs from its recomputed value by more than this.
FEATURE_TOLERANCE = 1e-6

_MISMATCH_COLUMNS = {
    "is_juvenile_offender": "wrong_juvenile",
    "prior_crime_density": "wrong_density",
    "high_prior_count": "wrong_high_prior",
}


def population_stability(
    live_df: DataFrame,
    train_df: DataFrame,
    period_col: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the population stability index (PSI) of the live data per feature and period.

    Bin edges are the exact deciles of the training data, deduplicated. Both distributions are
    smoothed by adding 0.5 to every bin count, so the index stays finite when a bin is empty.
    """

    def count_feature_values(df: DataFrame, keys: list[str]) -> DataFrame:
        unpivoted_df = df.unpivot(keys, list(features), "feature", "value")
        return value_counts(unpivoted_df, [*keys, "feature"], "value")

    train_counts_df = materialize(count_feature_values(train_df, []))
    # `edges_df` and `expected_df` have one row per feature, so both are safe to broadcast.
    edges_df = decile_edges(train_counts_df, ["feature"], "value").selectExpr(
        "feature", "array_distinct(edges) AS cuts"
    )

    def compute_bin_proportions(counts_df: DataFrame, keys: list[str]) -> DataFrame:
        bin_counts_sql = ", ".join(
            f"sum(if(bin_no = {bin_no}, n, 0))" for bin_no in range(10)
        )
        return (
            counts_df.join(broadcast(edges_df), "feature", "left")
            .withColumn("cuts", expr("coalesce(cuts, array())"))
            .withColumn("bin_no", expr("size(filter(cuts, cut -> cut < value))"))
            .groupBy(*keys, "feature", expr("size(cuts) + 1 AS bins"))
            .agg(F.sum("n").alias("n"), expr(f"array({bin_counts_sql}) AS sizes"))
            .withColumn(
                "shares",
                expr(
                    "transform(slice(sizes, 1, bins), s -> (s + 0.5D) / (n + bins / 2))"
                ),
            )
        )

    expected_df = compute_bin_proportions(train_counts_df, []).selectExpr(
        "feature", "shares AS expected"
    )
    psi_terms = (
        "zip_with(shares, coalesce(expected, shares), (a, b) -> (a - b) * ln(a / b))"
    )
    return (
        compute_bin_proportions(
            count_feature_values(live_df, [period_col]), [period_col]
        )
        .join(broadcast(expected_df), "feature", "left")
        .selectExpr(
            period_col,
            "feature",
            "n",
            "bins",
            f"aggregate({psi_terms}, 0D, (psi, t) -> psi + t) AS psi",
        )
    )


def form_density_skew(forms_df: DataFrame, model: LinearModel) -> DataFrame:
    """Summarise by age how scores of valid forms change when density is capped as in training."""
    score_diff = expr(f"abs({PROBABILITY} - sent_{PROBABILITY})")
    return (
        _rescore_with_training_features(with_form_features(forms_df), model)
        .groupBy("age")
        .agg(
            count("*").alias("forms"),
            expr(
                "count_if(prior_crime_density <> sent_prior_crime_density) AS differing"
            ),
            count_if("flipped").alias("flipped"),
            avg(score_diff).alias("mean_gap"),
            F.max(score_diff).alias("max_gap"),
        )
    )


def count_feature_mismatches(
    df: DataFrame, model: LinearModel, caller_col: str = COURT
) -> DataFrame:
    """Count mismatches in submitted derived features, and the decisions they flip, per caller."""
    mismatch_counts = [
        expr(
            f"count_if(abs({name} - sent_{name}) > {FEATURE_TOLERANCE}) AS {output_col}"
        )
        for name, output_col in _MISMATCH_COLUMNS.items()
    ]
    return (
        _rescore_with_training_features(df, model)
        .groupBy(caller_col)
        .agg(
            count("*").alias("requests"),
            *mismatch_counts,
            count_if("flipped").alias("flipped"),
        )
    )


def daily_request_metrics(scored_df: DataFrame) -> DataFrame:
    """Aggregate volume, rejections, high-risk decisions and mean risk by court and sent date."""
    return scored_df.groupBy(COURT, to_date("sent_at").alias("sent_date")).agg(
        count("*").alias("requests"),
        count_if(isnull(PROBABILITY)).alias("rejected"),
        F.sum(risk_decision()).alias("high_risk"),
        avg(PROBABILITY).alias("mean_probability"),
    )


def _rescore_with_training_features(df: DataFrame, model: LinearModel) -> DataFrame:
    """Rescore with recomputed derived features, keeping the original values as `sent_<name>`."""
    recomputed_cols = history_features()
    sent_cols = {f"sent_{name}": col(name) for name in (*recomputed_cols, PROBABILITY)}
    rescored_df = model.score(
        model.score(df).withColumns(sent_cols).withColumns(recomputed_cols)
    )
    return rescored_df.withColumn(
        "flipped", risk_decision() != risk_decision(f"sent_{PROBABILITY}")
    )
