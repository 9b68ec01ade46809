"""Tests for operators that bound task size when keys or values are skewed."""

from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from plumbline.operators import joins, ordering
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples


def test_ranges_are_balanced_for_skewed_values(spark):
    df = spark.range(8000).selectExpr(
        "if(id % 3 = 0, 0.3D + id * 1e-15, exp(id / 400)) AS x"
    )
    ranges = ordering.with_value_ranges(df, "x", 16).groupBy(ordering.RANGE)
    range_stats = sorted(ranges.agg(count("*"), F.min("x"), F.max("x")).collect())
    assert max(size for _, size, _, _ in range_stats) < 600
    assert all(prev[3] < curr[2] for prev, curr in zip(range_stats, range_stats[1:]))


@pytest.mark.parametrize(
    ("keys", "ties", "range_size"),
    [*product([["k"], []], [False, True], [50, 1000]), (["k"], False, 1e-9)],
)
def test_running_totals_match_window_aggregation(
    spark, monkeypatch, keys, ties, range_size
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", range_size)
    value_expr = "id * id % 211" if ties else "id * 7 % 1009"
    df = spark.range(1000).selectExpr(
        "id",
        "nullif(least(id % 7, 3), 1) AS k",
        f"double({value_expr}) AS x",
        "id % 5 AS n",
    )
    running_total = F.sum("n").over(Window.partitionBy(*keys).orderBy("x"))
    expected_df = df.select(
        "*",
        (running_total - F.sum("n").over(Window.partitionBy(*keys, "x"))).alias(
            "n_below"
        ),
        running_total.alias("n_upto"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("n_total"),
    )
    assert_same_rows(
        ordering.running_totals(df, keys, "x", ["n"], ties=ties), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_limit", [1000, 10], ids=["broadcast", "salted"])
def test_lookup_join_matches_null_safe_join(spark, monkeypatch, how, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(300).selectExpr("nullif(id, 0) AS k", "-id AS v")
    joined_df = joins.lookup_join(df, lookup_df, ["k"], how)
    expected_df = df.join(lookup_df.toDF("other", "v"), expr("k <=> other"), how).drop(
        "other"
    )
    assert ("_salt" in get_physical_plan(joined_df)) == (broadcast_limit < 300)
    assert_same_rows(joined_df, expected_df)


def test_salted_join_supports_map_columns_and_dotted_names(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    df = spark.range(50).selectExpr("least(id, 5) AS key", "map('n', id) AS `odd.name`")
    lookup_df = spark.range(6).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup_join(df, lookup_df, ["key"]).selectExpr(
        "`odd.name`['n']", "found"
    )
    assert to_sorted_tuples(joined_df) == [(n, -min(n, 5)) for n in range(50)]
