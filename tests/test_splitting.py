"""Tests that stratified splits meet exact class quotas regardless of partitioning."""

import hashlib
import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.operators import splitting
from tests.support import get_physical_plan


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=4), st.fractions(0, 1))
def test_quotas_sum_to_test_size_and_are_proportional_within_one_row(
    class_sizes, test_fraction
):
    quotas = splitting.allocate_class_quotas(
        dict(enumerate(class_sizes)), test_fraction
    )
    test_size = math.ceil(sum(class_sizes) * test_fraction)
    assert sum(quotas.values()) == test_size
    for label, size in enumerate(class_sizes):
        assert abs(quotas[label] - Fraction(test_size * size, sum(class_sizes))) < 1


def test_remainder_ties_are_broken_by_lowest_label():
    assert splitting.allocate_class_quotas({1: 2, 0: 2}, Fraction(1, 5)) == {0: 1, 1: 0}


@pytest.mark.parametrize(
    ("size", "share"), [(1, 0.2), (7, 0.2), (7, 0), (7, 1), (5000, 0.3)]
)
def test_holds_out_lowest_hash_rows_per_class(spark, monkeypatch, size, share):
    monkeypatch.setattr(splitting, "_DIGITS_PER_PASS", 1)
    ids_by_label = {label: list(range(label, size, 3)) for label in range(min(size, 3))}
    quotas = splitting.allocate_class_quotas(
        {k: len(v) for k, v in ids_by_label.items()}, Fraction(str(share))
    )
    expected_ids = set()
    for label, case_ids in ids_by_label.items():
        case_ids.sort(
            key=lambda case_id: hashlib.md5(f"7:{case_id}".encode()).hexdigest()
        )
        expected_ids.update(case_ids[: quotas[label]])

    df = spark.range(size, numPartitions=5).selectExpr("id", "int(id % 3) AS label")
    split_df = splitting.stratified_split(df, share, seed=7)
    assert {
        row.id for row in split_df.filter(splitting.IS_TEST).collect()
    } == expected_ids
    assert split_df.filter(splitting.IS_TRAIN).count() == size - len(expected_ids)
    assert "Exchange" not in get_physical_plan(split_df)


def test_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        splitting.stratified_split(spark.range(10).selectExpr("1 AS id", "0 AS label"))
