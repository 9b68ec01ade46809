"""Table profiling: shape, missing values, distributions and correlations.

Each profile aggregates all its columns at once, so only a few values per task are shuffled.
Functions that take a `weight` can share one `count_by_columns` result to avoid repeated full scans.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
)

from plumbline.functions.columns import as_column, explode_records, quoted
from plumbline.functions.numbers import percentage, rounded_ratio
from plumbline.functions.text_types import finite_or_null
from plumbline.operators.joins import append_null_row
from plumbline.operators.ordering import rank_report
from plumbline.schema import BASELINE, GROUP, OUTCOME
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import materialize

WEIGHT = "_rows"

# A sketch keeps the 2^14 smallest hashes: exact below that cardinality, about 0.8% error above.
_SKETCH_BITS = 14


def count_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct combination of `columns` as `WEIGHT`, and materialise the result."""
    return materialize(df.groupBy(*map(quoted, columns)).agg(count("*").alias(WEIGHT)))


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's position and data type, with the table's row and column counts."""
    data_types = [dtype.removesuffix("_ntz") for _, dtype in df.dtypes]
    return (
        df.agg(count("*").alias("n_rows"))
        .select("n_rows", posexplode(lit(df.columns)).alias("column_no", "column_name"))
        .select(
            "column_name",
            "column_no",
            get(lit(data_types), "column_no").alias("data_type"),
            "n_rows",
            lit(len(data_types)).alias("n_columns"),
        )
    )


def class_distribution(
    df: DataFrame, label: str = OUTCOME, weight: str = "1"
) -> DataFrame:
    """Return each label's row count and its percentage of all rows, including unlabelled ones."""
    counts_df = df.groupBy(as_column(label).alias("label")).agg(
        expr(f"sum({weight}) AS n")
    )
    pct = percentage("n", F.sum("n").over(Window.partitionBy()), 1)
    return counts_df.withColumn("pct", pct).filter(isnotnull("label"))


def positive_rate(df: DataFrame, label: str = OUTCOME) -> DataFrame:
    """Return one row with positives as a percentage of all rows, including unlabelled ones."""
    counts_df = df.agg(
        count("*").alias("n"), count_if(as_column(label) == 1).alias("positives")
    )
    return counts_df.withColumn("positive_pct", percentage("positives", "n", 1))


def missing_profile(df: DataFrame) -> DataFrame:
    """Return the columns containing nulls or NaN, ranked by missing count."""
    non_null_counts = [f"count({value})" for value in _nan_to_null_exprs(df)]
    report_df = (
        df.selectExpr(
            "count(*) AS n", f"array({', '.join(non_null_counts)}) AS present"
        )
        .select("n", _explode_column_stats(df, "present"))
        .selectExpr("column_name", "n - present AS missing_count", "n")
        .filter("missing_count > 0")
        .withColumn("missing_pct", percentage("missing_count", "n", 2))
        .drop("n")
    )
    return rank_report(report_df, "missing_count", "column_name")


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each column.

    The estimate is independent of row order, duplicates and partitioning.
    """
    stat_exprs = [f"""struct(
            count({value}) AS n,
            theta_sketch_estimate(
                theta_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {_SKETCH_BITS})
            ) AS approx_distinct)""" for value in _nan_to_null_exprs(df)]
    return (
        df.selectExpr(f"array({', '.join(stat_exprs)}) AS figures")
        .select(_explode_column_stats(df, "figures"))
        .select("column_name", "figures.*")
    )


def null_counts(
    df: DataFrame, columns: Mapping[str, str], score: str = BASELINE
) -> DataFrame:
    """Return one row with the row count, null counts and the minimum and maximum of `score`.

    `columns` maps each output name to the column whose nulls are counted.
    """
    count_exprs = [
        count_if(isnull(column)).alias(name) for name, column in columns.items()
    ]
    return df.agg(count("*").alias("n"), *count_exprs, *_min_max_aggs(score))


def value_range(df: DataFrame, score: str = BASELINE) -> DataFrame:
    """Return one row with the minimum and maximum score."""
    return df.agg(*_min_max_aggs(score))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min and max, ignoring nulls."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def outcome_by_group(
    df: DataFrame, group_col: str = GROUP, label: str = OUTCOME, weight: str = "1"
) -> DataFrame:
    """Rank non-null groups by their mean label."""
    counts_df = (
        df.filter(isnotnull(group_col))
        .groupBy(group_col)
        .agg(
            expr(f"sum(nvl2({label}, {weight}, 0)) AS n"),
            expr(f"sum(nvl2({label}, {label} * {weight}, 0)) AS total"),
        )
    )
    return rank_report(counts_df, try_divide("total", "n"), group_col).select(
        group_col,
        "n",
        rounded_ratio("total", "n", 3).alias("reoffense_rate"),
        col("total").alias("total_reoffended"),
        "rank_no",
    )


def histogram(
    df: DataFrame, columns: Sequence[str], num_bins: int = 30, weight: str = "1"
) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant column
    spans its value +/-0.5.
    """
    values = {name: finite_or_null(as_column(name).cast("double")) for name in columns}
    min_max_row = df.agg(
        *[array(F.min(value), F.max(value)) for value in values.values()]
    ).first()
    bounds = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in zip(columns, min_max_row, strict=True)
        if low is not None
    }
    bin_rows = []
    for name, (low, high) in bounds.items():
        edges = [low + i * ((high - low) / num_bins) for i in range(num_bins)] + [high]
        bin_rows += [(name, i, edges[i], edges[i + 1], 0) for i in range(num_bins)]
    empty_bins_df = create_local_df(
        df.sparkSession,
        bin_rows,
        "column_name string, bin_no int, lo double, hi double, n bigint",
    )
    if not bounds:
        return empty_bins_df

    # Floating-point division can pick an adjacent bin, so check the estimate against both edges.
    bin_no = f"""guess - int(value < low + guess * width)
        + int(guess < {num_bins - 1} AND value >= low + (guess + 1) * width)"""
    binned_df = (
        df.select(
            expr(f"bigint({weight}) AS n"),
            explode_records(
                {
                    "column_name": name,
                    "value": values[name],
                    "low": lo,
                    "width": (hi - lo) / num_bins,
                }
                for name, (lo, hi) in bounds.items()
            ),
        )
        .filter(isnotnull("value"))
        .withColumn("guess", expr(f"least(int((value - low) / width), {num_bins - 1})"))
        .selectExpr("column_name", f"{bin_no} AS bin_no", "n")
    )
    return (
        empty_bins_df.unionByName(binned_df, allowMissingColumns=True)
        .groupBy("column_name", "bin_no")
        .agg(F.max("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"))
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, using pairwise-complete rows.

    r is null when undefined: fewer than two complete rows, or a constant column. Duplicate rows are
    pre-aggregated, and each pair is centred on its own means before squaring.
    """
    if weight is None:
        df, weight = count_by_columns(df, columns), WEIGHT
    values = _nan_to_null_exprs(df.select(*map(quoted, columns)))
    pair_exprs = [
        f"struct({a} AS a, {b} AS b, double({values[a]}) AS x, double({values[b]}) AS y)"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    pairs_df = (
        append_null_row(df)
        .selectExpr(f"inline(array({', '.join(pair_exprs)}))", f"{weight} AS w")
        .selectExpr(
            "a",
            "b",
            "nvl2(y, x, NULL) AS x",
            "nvl2(x, y, NULL) AS y",
            "nvl2(x + y, w, 0) AS w",
        )
    )
    mean_template = "if(min({0}) = max({0}), min({0}), try_divide(sum(w * {0}), sum(w))) AS mean_{0}"
    means_df = pairs_df.groupBy("a", "b").agg(
        *[expr(mean_template.format(name)) for name in "xy"]
    )
    comoment = "sum(w * ({0} - mean_{0}) * ({1} - mean_{1}))".format
    denominator = f"sqrt({comoment('x', 'x')} * {comoment('y', 'y')})"
    column_names = lit(list(columns))
    return (
        pairs_df.join(broadcast(means_df), ["a", "b"])
        .groupBy("a", "b")
        .agg(
            F.sum("w").alias("n"),
            expr(f"try_divide({comoment('x', 'y')}, {denominator}) AS r"),
        )
        .selectExpr(
            "explode(array_distinct(array(a, b))) AS one", "a + b AS both", "n", "r"
        )
        .select(
            get(column_names, "one").alias("column_a"),
            get(column_names, col("both") - col("one")).alias("column_b"),
            "n",
            "r",
        )
    )


def _nan_to_null_exprs(df: DataFrame) -> list[str]:
    """Return a SQL expression for each column, with NaN replaced by null."""
    return [
        f"nanvl({quoted(name)}, NULL)" if dtype in ("float", "double") else quoted(name)
        for name, dtype in df.dtypes
    ]


def _explode_column_stats(df: DataFrame, stats_col: str) -> Column:
    """Explode an array with one statistic per column of `df` into (column_name, statistic) rows."""
    return explode(map_from_arrays(lit(df.columns), stats_col)).alias(
        "column_name", stats_col
    )


def _min_max_aggs(score: str) -> list[Column]:
    return [F.min(score).alias("min_score"), F.max(score).alias("max_score")]
