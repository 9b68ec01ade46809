"""SHAP explanations for linear models, in log-odds (Lundberg and Lee, NeurIPS 2017).

A feature's contribution is its coefficient times its scaled deviation from the background mean.
These operators use the model's own means; use `LinearModel.centred_on` to switch to another
background. Contributions are computed row by row, without a shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, try_element_at

from plumbline.functions.columns import explode_records, typed_literal
from plumbline.functions.numbers import TIE_DIGITS, sigmoid
from plumbline.models.linear import LinearModel
from plumbline.operators.ordering import rank_report
from plumbline.schema import FEATURES, GROUP, ID, RUN
from plumbline.sources.tables import create_local_df


class Background(NamedTuple):
    """Summary of a SHAP background dataset: its row count and, if non-empty, its feature means."""

    rows: int
    means: tuple[float, ...]

    def centre(self, model: LinearModel) -> LinearModel:
        """Return the model centred on this background, or unchanged if the background is empty."""
        return model.centred_on(self.means) if self.rows else model


def compute_background(df: DataFrame, features: Sequence[str] = FEATURES) -> Background:
    """Compute the background row count and feature means over all of `df`."""
    row_count, *means = df.selectExpr(
        "count(*)", *[f"avg({name})" for name in features]
    ).first()
    return Background(row_count, tuple(means))


def base_values(
    spark: SparkSession, models: Mapping[str, LinearModel], background: Background
) -> DataFrame:
    """Return each model's SHAP base value: its mean margin over the background."""
    rows = [
        (
            run_id,
            background.rows,
            background.centre(model).intercept if background.rows else None,
        )
        for run_id, model in models.items()
    ]
    df = create_local_df(
        spark, rows, f"{RUN} string, background_rows bigint, base_value double"
    )
    return df.withColumn("base_probability", sigmoid("base_value"))


def contributions(df: DataFrame, model: LinearModel, key: str = ID) -> DataFrame:
    """Return the unscaled `feature_value` and its contribution `phi` per key and feature."""
    structs_sql = ", ".join(
        f"struct({_contribution_fields_sql(name)})" for name in model.features
    )
    return _with_contributions(df, model).selectExpr(
        key, f"inline(array({structs_sql}))"
    )


def contribution_summary(df: DataFrame, model: LinearModel, key: str = ID) -> DataFrame:
    """Return the row count and contribution per distinct feature value, for a summary plot."""
    grouped = contributions(df, model, key).groupBy("feature", "feature_value")
    return grouped.agg(F.count("*").alias("n"), F.max("phi").alias("phi"))


def waterfall(df: DataFrame, model: LinearModel, key: str = ID) -> DataFrame:
    """Accumulate each row's contributions from base value to margin, largest magnitude first."""
    num_features = len(model.features)
    cumulative_exprs = [
        " + ".join(["base_value", *[f"ranked[{i}].phi" for i in range(step)]])
        for step in range(num_features + 1)
    ]
    return (
        _with_ranked_contributions(df, model, key)
        .withColumn("base_value", lit(model.intercept))
        .withColumn("levels", F.expr(f"array({', '.join(cumulative_exprs)})"))
        .selectExpr(key, "levels", "posexplode(ranked) AS (place, step)")
        .selectExpr(
            key,
            "place + 1 AS step_no",
            "step.feature",
            "step.feature_value",
            "step.phi",
            "levels[place] AS start_value",
            "levels[place + 1] AS end_value",
        )
    )


def top_reasons(
    df: DataFrame, model: LinearModel, key: str = ID, count: int = 3
) -> DataFrame:
    """Return each row's top `count` features by absolute contribution, with their direction."""
    return (
        _with_ranked_contributions(df, model, key)
        .selectExpr(key, f"posexplode(slice(ranked, 1, {count})) AS (place, reason)")
        .selectExpr(
            key,
            "place + 1 AS rank_no",
            "reason.feature",
            "reason.feature_value",
            "reason.phi",
            """CASE WHEN reason.phi > 0 THEN 'raises'
                    WHEN reason.phi < 0 THEN 'lowers'
                    ELSE 'none' END AS direction""",
        )
    )


def feature_importance(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Rank each model's features by mean absolute contribution, and report the min and max.

    A contribution depends on a single feature, so rows are pre-aggregated by feature value.
    """
    features = list(
        dict.fromkeys(name for model in models.values() for name in model.features)
    )
    terms = {name: [] for name in features}
    for run_id, model in models.items():
        for name, mean, scale, coef in zip(
            model.features, model.means, model.scales, model.coefs
        ):
            terms[name].append(
                {RUN: run_id, "mean": mean, "scale": scale, "coef": coef}
            )
    terms_by_feature = typed_literal(
        terms,
        f"map<string, array<struct<{RUN} string, mean double, scale double, coef double>>>",
    )
    report_df = (
        df.unpivot([], features or FEATURES, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
        .select("*", inline(try_element_at(terms_by_feature, "feature")))
        .withColumn("phi", F.expr("coef * (value - mean) / scale + 0D"))
        .groupBy(RUN, "feature")
        .agg(
            F.expr("sum(n * abs(phi)) / sum(n) AS mean_abs_phi"),
            F.min("phi").alias("min_phi"),
            F.max("phi").alias("max_phi"),
        )
    )
    return rank_report(report_df, "mean_abs_phi", "feature", [RUN])


def decompose_group_gaps(
    df: DataFrame, model: LinearModel, group: str = GROUP
) -> DataFrame:
    """Decompose the gap between each group's mean margin and the overall mean by feature."""
    sums = [F.sum(name).alias(name) for name in model.features]
    feature_records = explode_records(
        {
            "feature": name,
            "total": F.expr(f"double({name})"),
            "coef": coef,
            "scale": scale,
        }
        for name, coef, scale in zip(
            model.features, model.coefs, model.scales, strict=True
        )
    )
    feature_window = Window.partitionBy("feature")
    return (
        df.groupBy(group)
        .agg(F.count("*").alias("n"), *sums)
        .select(group, "n", feature_records)
        .withColumn(
            "overall",
            F.sum("total").over(feature_window) / F.sum("n").over(feature_window),
        )
        .selectExpr(
            group,
            "feature",
            "n",
            "total / n AS mean_value",
            "coef * (total / n - overall) / scale + 0D AS phi_gap",
        )
    )


def _with_contributions(df: DataFrame, model: LinearModel) -> DataFrame:
    return df.withColumns(
        {f"phi_{name}": phi for name, phi in model.contributions().items()}
    )


def _contribution_fields_sql(name: str) -> str:
    return f"'{name}' AS feature, double({name}) AS feature_value, phi_{name} AS phi"


def _with_ranked_contributions(
    df: DataFrame, model: LinearModel, key: str
) -> DataFrame:
    """Select the key and `ranked`: contributions by descending magnitude, then feature name."""
    structs_sql = ", ".join(
        f"struct(-{_round_magnitude_sql(f'abs(phi_{name})')} AS size, {_contribution_fields_sql(name)})"
        for name in model.features
    )
    return _with_contributions(df, model).selectExpr(
        key, f"sort_array(array({structs_sql})) AS ranked"
    )


def _round_magnitude_sql(expr: str) -> str:
    """Build SQL to round a magnitude for comparison. Doubles >= 2^23 are already coarse enough."""
    return (
        f"if({expr} < {2**23}, rint({expr} * 1e{TIE_DIGITS}) / 1e{TIE_DIGITS}, {expr})"
    )
