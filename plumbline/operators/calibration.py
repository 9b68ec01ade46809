"""Score distributions and calibration: reliability bins, quantiles and isotonic regression."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    map_from_arrays,
    percentile_approx,
)

from plumbline.kernels.isotonic import pool_adjacent_violators
from plumbline.operators.joins import lookup_join
from plumbline.operators.metrics import score_counts
from plumbline.operators.ordering import (
    RANGE,
    compute_num_ranges,
    running_totals,
    with_value_ranges,
)
from plumbline.schema import LABEL, PROBABILITY
from plumbline.sources.workspace import materialize

# Merge fan-in: the number of adjacent score ranges a task merges at each level of an isotonic fit.
RANGES_PER_MERGE = 32


def reliability_bins(df: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute mean probability, positive rate and Brier score per equal-width probability bin."""
    bin_no = expr(f"least(int({bins} * {PROBABILITY}), {bins - 1}) AS bin_no")
    return df.groupBy(*keys, bin_no).agg(
        count("*").alias("n"),
        avg(PROBABILITY).alias("mean_probability"),
        avg(LABEL).alias("positive_rate"),
        expr(f"avg(pow({PROBABILITY} - {LABEL}, 2)) AS brier"),
    )


def score_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate probability percentiles with mergeable sketches (rank error <= 1/`accuracy`)."""
    scores = percentile_approx(
        PROBABILITY, [pct / 100 for pct in percentiles], accuracy
    )
    scores_by_percentile = map_from_arrays(lit(list(percentiles)), "scores")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n"), scores.alias("scores"))
        .select(*keys, "n", explode(scores_by_percentile).alias("pct", "score"))
        .select(*keys, "pct", "n", "score")
    )


def fit_isotonic(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an exact least-squares isotonic regression of the outcome rate on each distinct score.

    The pool adjacent violators algorithm yields the same blocks regardless of merge order, so each
    score range is pooled independently and adjacent ranges are then merged hierarchically. A range
    of m rows yields at most about m^(2/3) blocks, because their rates are distinct fractions.
    """
    counts_df = score_counts(df, keys)
    num_ranges = compute_num_ranges(counts_df)
    points_df = with_value_ranges(counts_df, "score", num_ranges).selectExpr(
        *keys, RANGE, "score", "positives + negatives AS n", "positives"
    )

    def pool_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score")
        positives = pdf["positives"].to_numpy()
        sizes = pdf["n"].to_numpy()
        block_starts = pool_adjacent_violators(positives, sizes)
        return pdf.iloc[block_starts].assign(
            n=np.add.reduceat(sizes, block_starts),
            positives=np.add.reduceat(positives, block_starts),
            last_range=np.maximum.reduceat(pdf["last_range"].to_numpy(), block_starts),
        )

    blocks_df = points_df.withColumn("last_range", col(RANGE))
    span = 1
    while span < num_ranges:
        blocks_df = blocks_df.withColumn("span_no", expr(f"{RANGE} div {span}"))
        blocks_df = blocks_df.groupBy(*keys, "span_no").applyInPandas(
            pool_blocks, blocks_df.schema
        )
        span *= RANGES_PER_MERGE
    blocks_df = blocks_df.groupBy(*keys).applyInPandas(pool_blocks, blocks_df.schema)

    # Emit a marker in every range a block spans, sorted just before the scores it forward-fills.
    block_markers_df = blocks_df.selectExpr(
        *keys,
        f"explode(sequence({RANGE}, last_range)) AS {RANGE}",
        "score",
        "positives / n AS calibrated",
    )
    forward_fill_window = (
        Window.partitionBy(*keys, RANGE)
        .orderBy("score", asc_nulls_last("calibrated"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        points_df.unionByName(block_markers_df, allowMissingColumns=True)
        .withColumn(
            "calibrated", last("calibrated", ignorenulls=True).over(forward_fill_window)
        )
        .where(isnotnull("n"))
        .drop(RANGE)
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the row count `n` for each distinct value within `keys`."""
    return df.groupBy(*keys, value).agg(count("*").alias("n"))


def decile_edges(counts_df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the nine exact decile `edges` within `keys` from materialized `value_counts`.

    Edge k is the value at rank ceil(k * n / 10) among the n rows in ascending order.
    """
    edges = [
        f"min(if(10 * n_upto >= {k} * n_total, {value}, NULL))" for k in range(1, 10)
    ]
    cumulative_df = running_totals(counts_df, keys, value, ["n"])
    return cumulative_df.groupBy(*keys).agg(expr(f"array({', '.join(edges)}) AS edges"))


def with_deciles(
    df: DataFrame, value: str, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add decile column `name`: 1 + floor(10 * share of rows within `keys` with a smaller value).

    Ties share a decile. Rows are compared against the nine edges, which avoids sorting them.
    The input is scanned twice and should be materialized.
    """
    edges_df = decile_edges(materialize(value_counts(df, keys, value)), keys, value)
    if keys:
        df = lookup_join(df, edges_df, keys)
    else:
        df = df.withColumn("edges", lit(edges_df.first().edges).cast("array<double>"))
    edges_below_sql = " + ".join(f"int(edges[{i}] < {value})" for i in range(9))
    return df.withColumn(name, expr(f"1 + {edges_below_sql}")).drop("edges")
