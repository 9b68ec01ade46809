"""Tests for Silver cleaning rules and Gold features on hand-picked records."""

import pytest
from pyspark.errors import NumberFormatException
from pytest import approx

from plumbline.operators.cleaning import (
    clean,
    clean_with_min,
    enforce_types,
    reconcile_row_counts,
)
from plumbline.operators.features import engineered_features, to_gold
from plumbline.plans import inputs
from plumbline.schema import SILVER_TYPES
from plumbline.sources.tables import create_local_df
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples

INT_MAX = 2**31 - 1


def make_silver_df(spark, columns, rows):
    """Build a DataFrame with the Silver schema, with nulls in every column not in `columns`."""
    df = create_local_df(
        spark, rows, ", ".join(f"{name} {SILVER_TYPES[name]}" for name in columns)
    )
    return df.selectExpr(
        *[
            n if n in columns else f"CAST(NULL AS {dtype}) AS {n}"
            for n, dtype in SILVER_TYPES.items()
        ]
    )


@pytest.fixture(scope="module")
def bronze(spark):
    rows = [
        *[(1, 0, 1, 25), (1, 0, 1, 25), (2, 1, 10, 40), (3, None, 5, 30)],
        *[
            (4, 0, 0, 30),
            (5, 0, 11, 30),
            (6, 0, -1, 30),
            (7, 0, None, 30),
            (8, 1, 5, None),
        ],
        *[(9, None, 5, 21), (9, 1, 5, 22), (10, 0, 4, None), (10, 0, 4, 30)],
    ]
    return make_silver_df(
        spark, ["id", "is_violent_recid", "v_decile_score", "age"], rows
    )


def test_deduplication_prefers_valid_rows_and_non_null_values(bronze):
    assert to_sorted_tuples(clean(bronze, ["age"])) == [
        (1, 25),
        (2, 40),
        (8, None),
        (9, 22),
        (10, 30),
    ]


def test_minimum_includes_invalid_duplicates(bronze):
    cleaned_df = clean_with_min(
        bronze.withColumn("youngest", bronze.age), "youngest", ["age"]
    )
    assert to_sorted_tuples(cleaned_df.filter("id IN (3, 9)")) == [(9, 22, 21)]


def test_row_counts_reconcile(bronze):
    assert to_sorted_tuples(reconcile_row_counts(bronze)) == [(13, 5, 8, 61.5, 2, 4, 2)]


def test_cleaning_is_idempotent(spark, awkward_dir):
    silver_df = inputs.silver(spark, awkward_dir)
    assert_same_rows(clean(silver_df.union(silver_df).repartition(3)), silver_df)


def test_invalid_cast_raises_unless_lenient(spark):
    raw_df = create_local_df(spark, [("31",), ("N/A",)], "age string")
    assert to_sorted_tuples(enforce_types(raw_df, {"age": "int"}, lenient=True)) == [
        (31,),
        (None,),
    ]
    with pytest.raises(NumberFormatException):
        enforce_types(raw_df, {"age": "int"}).collect()


def test_plan_uses_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, small_dir
):
    plan = get_physical_plan(inputs.silver(spark, small_dir, ["race"]))
    assert (
        "GreaterThanOrEqual(v_decile_score,1), LessThanOrEqual(v_decile_score,10)"
        in plan
    )
    assert "IsNotNull(is_violent_recid)" in plan
    assert (
        "struct<id:bigint,race:string,v_decile_score:int,is_violent_recid:int>" in plan
    )
    assert "partial_min" in plan
    assert plan.count(") Exchange") == 1


FEATURE_CASES = [
    ((18, 3, 0, 0, "F", "Male"), (0, 3.0, 0, 2, 1)),
    ((19, 4, 1, 0, "M", "Female"), (1, 4.0, 1, 1, 0)),
    ((25, 7, 0, 2, "O", "Male"), (1, 1.0, 1, 0, 1)),
    ((32, 7, 0, 0, "f", "male"), (0, 0.5, 1, 0, 0)),
    ((50, 8, 1, -1, "M", " Male"), (0, 8 / 14, 1, 1, 0)),
    ((None, 7, None, 1, None, None), (0, 0.5, 1, 0, 0)),
    ((17, None, 0, 0, "F", "Female"), (0, None, 0, 2, 0)),
    ((-INT_MAX, INT_MAX, INT_MAX, INT_MAX, "", ""), (1, INT_MAX, 1, 0, 0)),
]


def test_engineered_features_handle_edge_cases(spark):
    columns = [
        "age",
        "priors_count14",
        "juv_fel_count",
        "juv_misd_count",
        "c_charge_degree",
        "sex",
    ]
    silver_df = make_silver_df(
        spark, ["id", *columns], [(i, *c[0]) for i, c in enumerate(FEATURE_CASES)]
    )
    gold_rows = to_sorted_tuples(
        to_gold(silver_df).select("id", *engineered_features())
    )
    assert [row[1:] for row in gold_rows] == [
        approx(expected) for _, expected in FEATURE_CASES
    ]
