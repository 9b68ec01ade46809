"""Sensitivity analysis: permutation importance, counterfactuals and partial dependence."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    first,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from plumbline.functions.columns import typed_literal
from plumbline.functions.decisions import risk_decision
from plumbline.functions.numbers import TIE_DIGITS, round_half_even
from plumbline.models.linear import MARGIN, LinearModel
from plumbline.operators.features import history_features, to_cells
from plumbline.operators.joins import append_null_row
from plumbline.operators.metrics import roc_auc
from plumbline.operators.ordering import compute_num_ranges, running_totals
from plumbline.schema import GROUP, ID, LABEL, PRIORS, PROBABILITY, SEED
from plumbline.sources.workspace import materialize

_UNSHUFFLED = -1


def with_donors(df: DataFrame, num_permutations: int, seed: int = SEED) -> DataFrame:
    """Pair each row (`own`) with one `donor` row per random permutation (`shuffle`) of all rows.

    Rows are numbered by a seeded hash of their unique id, once as recipients and once per
    permutation, then joined on row number. `df` should be materialised.
    """
    range_bits = max(math.ceil(math.log2(compute_num_ranges(df))), 1)
    hashed_df = df.select(
        struct("*").alias("own"),
        expr(f"explode(sequence(0, {num_permutations})) AS shuffle"),
    ).withColumns({"lot": xxhash64(lit(seed), "shuffle", f"own.{ID}"), "row": lit(1)})
    numbered_df = running_totals(
        hashed_df, ["shuffle"], "lot", ["row"], shiftright("lot", 64 - range_bits)
    )
    numbered_df = materialize(numbered_df.select("shuffle", "row_below", "own"))
    donors_df = numbered_df.filter("shuffle > 0").withColumnRenamed("own", "donor")
    return (
        numbered_df.filter("shuffle = 0")
        .drop("shuffle")
        .join(donors_df, "row_below")
        .drop("row_below")
    )


def permutation_importance(
    df: DataFrame, model: LinearModel, num_permutations: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute the mean drop in AUC when each feature in turn is permuted across all rows.

    `df` is read more than once and should be materialised.
    """
    contributions_df = df.withColumns({MARGIN: model.margin(), **model.contributions()})
    contributions_df = contributions_df.select(ID, LABEL, MARGIN, *model.features)
    permuted_margins = [
        expr(f"own.{MARGIN} + (donor.{name} - own.{name})") for name in model.features
    ]
    permuted_df = with_donors(contributions_df, num_permutations, seed).select(
        "shuffle",
        f"own.{LABEL}",
        posexplode(array(*permuted_margins)).alias("feature_no", MARGIN),
    )
    trials_df = permuted_df.union(
        contributions_df.select(lit(0), LABEL, lit(_UNSHUFFLED), MARGIN)
    )
    auc_df = roc_auc(
        trials_df, ["feature_no", "shuffle"], round_half_even(MARGIN, TIE_DIGITS)
    )
    return (
        auc_df.groupBy("feature_no")
        .agg(avg("roc_auc").alias("mean_auc"))
        .withColumn("base_auc", first("mean_auc").over(Window.orderBy("feature_no")))
        .filter(f"feature_no <> {_UNSHUFFLED} AND base_auc IS NOT NULL")
        .select(
            get(lit(list(model.features)), "feature_no").alias("feature"),
            "base_auc",
            expr("base_auc - mean_auc AS auc_drop"),
        )
    )


def counterfactual_priors(df: DataFrame, model: LinearModel, most: int) -> DataFrame:
    """Find the largest reduced priors count, up to `most`, that makes each high-risk row low risk.

    Every count is evaluated because the derived features can make risk non-monotonic.
    """
    candidates_sql = (
        f"if({PRIORS} >= 1, sequence(0, int(least({PRIORS} - 1, {most}))), NULL)"
    )
    candidates_df = (
        model.score(df)
        .filter(risk_decision() == 1)
        .selectExpr(
            "*",
            f"int({PRIORS}) AS own_priors",
            f"explode_outer({candidates_sql}) AS candidate",
        )
        .withColumn(PRIORS, col("candidate"))
        .withColumns(history_features())
        .withColumn("new_probability", model.probability())
    )
    low_risk_priors = when(risk_decision("new_probability") == 0, col("candidate"))
    return candidates_df.groupBy(
        ID, GROUP, col("own_priors").alias(PRIORS), PROBABILITY
    ).agg(
        F.max(low_risk_priors).alias("low_risk_priors"),
        max_by("new_probability", low_risk_priors).alias("new_probability"),
    )


def partial_dependence(
    df: DataFrame, model: LinearModel, feature_ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Compute mean risk and high-risk count with one feature set to each integer in its range.

    Derived features are recomputed at each grid value. Only distinct feature vectors are rescored.
    """
    grid = [
        {"feature": name, "grid_value": value}
        for name, (low, high) in feature_ranges.items()
        for value in range(low, high + 1)
    ]
    row_count = expr("positives + negatives")
    grid_df = (
        append_null_row(to_cells(df, features=model.features))
        .select(
            "*",
            inline(
                typed_literal(grid, "array<struct<feature string, grid_value int>>")
            ),
        )
        .withColumns(
            {n: expr(f"if(feature = '{n}', grid_value, {n})") for n in feature_ranges}
        )
        .withColumns(history_features())
    )
    return (
        model.score(grid_df)
        .groupBy("feature", "grid_value")
        .agg(
            (F.sum(row_count * col(PROBABILITY)) / F.sum(row_count)).alias(
                "mean_probability"
            ),
            coalesce(F.sum(row_count * risk_decision()), lit(0)).alias("high_risk"),
        )
    )
