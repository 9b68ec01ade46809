"""Tests that compare profiling results with NumPy, pandas and exact counts."""

import math

import numpy as np
from pyspark.sql import DataFrameWriter
from pytest import approx

from plumbline.operators import profiling
from plumbline.plans import exploration
from plumbline.sources.store import Store
from plumbline.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    index_by_key,
    stated,
    get_reference_pandas_df,
    to_pandas,
)


def test_histograms_match_numpy(spark):
    columns = {
        f"up_to_{max_value}": [n % (max_value + 1) for n in range(100)]
        for max_value in range(0, 100, 3)
    }
    columns["tenths"] = [n / 10 - 3 for n in range(97)] + [None, math.nan, math.inf]
    columns["nothing"] = [None] * 100
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{n} double" for n in columns)
    )
    result = to_pandas(profiling.histogram(df, list(columns))).sort_values("bin_no")

    assert set(result.column_name) == set(columns) - {"nothing"}
    for name, bins in result.groupby("column_name"):
        values = np.array(columns[name], float)
        counts, edges = np.histogram(values[np.isfinite(values)], 30)
        assert list(bins.n) == list(counts), name
        assert [*bins.lo, bins.hi.iloc[-1]] == list(edges), name


def test_correlation_uses_complete_pairs_and_is_null_when_undefined(spark):
    pairs = [(1, 1), (2, 5), (math.nan, 30), (4, 4), (9, None)]
    df = create_local_df(spark, pairs, "x double, `y.1` int").selectExpr(
        "*", "0.1D AS same"
    )
    result = index_by_key(
        profiling.correlation_matrix(df, df.columns), "column_a", "column_b"
    )
    assert (
        result["x", "y.1"][2:]
        == result["y.1", "x"][2:]
        == (3, approx(0.576557, abs=1e-6))
    )
    assert result["x", "same"][2:] == (4, None)


def test_raw_table_distinct_counts_are_within_tolerance(spark, data_dir):
    raw_pdf = get_reference_pandas_df("layer_scan", data_dir)
    assert index_by_key(
        exploration.approx_distinct_profile(spark, data_dir), "column_name"
    ) == {
        name: (name, raw_pdf[name].count(), approx(raw_pdf[name].nunique(), rel=0.03))
        for name in raw_pdf
    }


def test_distinct_estimates_are_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "id", "string(id % 25000) AS code"
    )
    baseline, with_duplicates = (
        dict(profiling.distinct_profile(input_df).drop("n").collect())
        for input_df in (df, df.union(df.where("id % 3 = 0")).repartition(7))
    )
    assert (
        baseline == with_duplicates == approx({"id": 300_000, "code": 25_000}, rel=0.03)
    )


def test_exploration_writes_report_tables(spark, awkward_dir, tmp_path):
    exploration.explore_raw_data(spark, awkward_dir, str(tmp_path))
    store = Store(spark, tmp_path)
    reference_queries = {
        "table_profile": "table_profile",
        "missing_values": "missing_profile",
        "outcome_by_group": "outcome_by_group",
        "baseline_fpr": "baseline_fpr",
        "histograms": "histogram",
        "correlations": "correlation_matrix",
    }
    for report, query_name in reference_queries.items():
        assert_same_rows(
            store.table(f"reports/{report}").read(), stated(query_name, awkward_dir)
        )
    assert store.table("reports/class_distribution").read().count() == 4


def test_exploration_scans_screenings_three_times(spark, awkward_dir, monkeypatch):
    scans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        scans.append(sum("screenings.parquet" in path for path in df.inputFiles()) > 0)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    exploration.explore_raw_data(spark, awkward_dir)
    assert sum(scans) == 3


def test_correlation_is_numerically_stable_with_large_mean(spark):
    df = spark.range(100).selectExpr("1e12D + id % 10 AS x", "id % 10 * (id % 10) AS y")
    result = index_by_key(
        profiling.correlation_matrix(df, ["x", "y"]), "column_a", "column_b"
    )
    assert result["x", "y"].r == approx(
        np.corrcoef(np.arange(10), np.arange(10) ** 2)[0, 1]
    )
