"""Ranking for small reports, and running totals for tables of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_last,
    element_at,
    first,
    isnotnull,
    lit,
    row_number,
    when,
)

from plumbline.functions.columns import ColumnOrName, typed_literal, quoted

RANGE = "value_range"
ROWS_PER_RANGE = 100_000
MAX_RANGES = 2**14


def rank_report(
    report_df: DataFrame,
    metric: ColumnOrName,
    name: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `rank_no` to an aggregated report: descending by metric, ties by name, nulls last."""
    window = Window.partitionBy(*partition_cols).orderBy(
        desc_nulls_last(metric), asc_nulls_last(name)
    )
    return report_df.withColumn("rank_no", row_number().over(window))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the `n` rows with the smallest keys, ranked. Each task keeps only its own top `n`."""
    top_df = df.orderBy(key).limit(n)
    return top_df.withColumn("rank_no", row_number().over(Window.orderBy(key)))


def compute_num_ranges(df: DataFrame) -> int:
    """Return the number of ranges needed to keep each task small. Triggers a count."""
    return min(max(math.ceil(df.count() / ROWS_PER_RANGE), 1), MAX_RANGES)


def with_value_ranges(df: DataFrame, value: str, num_ranges: int) -> DataFrame:
    """Add `value_range`, bucketing a numeric column into at least `num_ranges` ascending ranges.

    The edges are quantiles, so ranges stay balanced on skewed data. They are embedded in the plan
    as literals, so range assignment is deterministic across task retries. `df` is read twice and
    should be materialised.
    """
    bucketed_df = df.withColumn(RANGE, lit(0))
    if num_ranges == 1:
        return bucketed_df
    depth = math.ceil(math.log2(num_ranges))
    probabilities = [i / 2**depth for i in range(1, 2**depth)]
    edges = typed_literal(
        df.approxQuantile(value, probabilities, 0.05 / 2**depth), "array<double>"
    )
    # Binary search over the edges, with one projection per step.
    for step in (2**level for level in reversed(range(depth))):
        above_edge = col(value) > element_at(edges, col(RANGE) + step)
        bucketed_df = bucketed_df.withColumn(
            RANGE, col(RANGE) + when(above_edge, step).otherwise(0)
        )
    return bucketed_df


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    count_cols: Sequence[str],
    value_range: Column | None = None,
    ties: bool = False,
) -> DataFrame:
    """Compute exact running totals by `order` within `keys`, without sorting a group in one task.

    For each of `count_cols`, adds `<count>_below` (over smaller values of `order`), `<count>_upto`
    (including equal values) and `<count>_total`. `df` should be materialised, with one row per
    non-null value of `order` in each group. Set `ties` to allow a few rows per value.

    Each group is range-partitioned on `order`, using `value_range` if given (it must be balanced
    and order-preserving) or quantiles otherwise. An offset row with the sums of all preceding
    ranges is prepended to each range, so ranges can be summed independently.
    """
    if value_range is not None:
        bucketed_df = _with_range_offsets(
            df.withColumn(RANGE, value_range), keys, count_cols
        )
    elif (num_ranges := compute_num_ranges(df)) > 1:
        bucketed_df = _with_range_offsets(
            with_value_ranges(df, order, num_ranges), keys, count_cols
        )
    else:
        bucketed_df = df.select(
            "*", lit(0).alias(RANGE), *_group_totals(keys, count_cols)
        )

    window = Window.partitionBy(RANGE, *keys).orderBy(asc_nulls_first(order))
    cumulative_window = (
        window
        if ties
        else window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    window_exprs, output_exprs = {}, []
    for name in count_cols:
        window_exprs[f"{name}_upto"] = F.sum(name).over(cumulative_window)
        window_exprs[f"{name}_total"] = first(f"{name}_total").over(cumulative_window)
        window_exprs[f"{name}_here"] = (
            F.sum(name).over(ties_window) if ties else col(name)
        )
        output_exprs += [
            f"{name}_upto - {name}_here AS {name}_below",
            f"{name}_upto",
            f"{name}_total",
        ]
    totals_df = bucketed_df.withColumns(window_exprs).filter(isnotnull(order))
    return totals_df.selectExpr(*map(quoted, df.columns), *output_exprs)


def _with_range_offsets(
    bucketed_df: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add one offset row per range with the sums of all preceding ranges and the group totals."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        F.sum(name).over(preceding_window).alias(name) for name in count_cols
    ]
    offsets_df = (
        bucketed_df.groupBy(*keys, RANGE)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(*keys, RANGE, *_group_totals(keys, count_cols), *offset_exprs)
    )
    return bucketed_df.unionByName(offsets_df, allowMissingColumns=True)


def _group_totals(keys: Sequence[str], count_cols: Sequence[str]) -> list[Column]:
    return [
        F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
        for name in count_cols
    ]
