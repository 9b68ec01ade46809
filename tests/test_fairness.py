"""Tests for fairness metrics on known confusion matrices, and for bootstrap interval widths."""

import math

import pytest
from pytest import approx

from plumbline.operators import fairness, metrics
from plumbline.plans import audits
from plumbline.sources.tables import create_local_df
from tests.support import index_by_key, stated, to_sorted_tuples

# (tn, fp, fn, tp) for six groups, including one with no positives and two with the same FPR.
CONFUSION_COUNTS = {
    "a": (229, 109, 31, 63),
    "b": (4, 1, 0, 0),
    "c": (4, 1, 1, 2),
    "d": (262, 50, 26, 15),
    "e": (71, 9, 6, 10),
    "f": (43, 2, 6, 4),
}


@pytest.fixture(scope="module")
def decided(spark):
    outcomes = [(0, 0.5), (0, 0.9), (1, 0.5), (1, 0.9)]
    rows = [
        (group, *outcome)
        for group, counts in CONFUSION_COUNTS.items()
        for outcome, count in zip(outcomes, counts)
        for _ in range(count)
    ]
    return create_local_df(spark, rows, "race string, label int, probability double")


def test_group_error_rates_match_known_values(decided):
    report_df = fairness.group_error_rates(decided)
    assert to_sorted_tuples(report_df.select("rank_no", "race", "n", "fpr", "fnr")) == [
        (1, "a", 432, 0.322, 0.330),
        (2, "b", 5, 0.200, 0.000),
        (3, "c", 8, 0.200, 0.333),
        (4, "d", 353, 0.160, 0.634),
        (5, "e", 96, 0.112, 0.375),
        (6, "f", 55, 0.044, 0.600),
    ]


def test_overall_metrics_match_known_values(decided):
    positive = index_by_key(metrics.classification_report(decided), "entry")["1"]
    assert (round(positive.precision_score, 2), round(positive.recall_score, 2)) == (
        0.35,
        0.57,
    )
    assert (
        round(metrics.binary_f1(decided).first().f1, 4)
        == round(positive.f1_score, 4)
        == 0.4372
    )


def test_bootstrap_intervals_are_deterministic_and_match_normal_approximation(
    spark, data_dir
):
    result = index_by_key(
        audits.bootstrap_fpr_intervals(spark, data_dir), "run_id", "race"
    )
    assert result == index_by_key(
        audits.bootstrap_fpr_intervals(spark, data_dir), "run_id", "race"
    )
    assert {key: (row.negatives, row.fp) for key, row in result.items()} == {
        (row["run_id"], row["race"]): (row["tn"] + row["fp"], row["fp"])
        for row in stated("group_confusion", data_dir).to_pylist()
        if row["tn"] + row["fp"]
    }
    for row in result.values():
        assert (
            0 <= row.fpr_low <= row.fpr == row.fp / row.negatives <= row.fpr_high <= 1
        )
        std_error = math.sqrt(row.fpr * (1 - row.fpr) / row.negatives)
        if std_error == 0 or min(row.fp, row.negatives - row.fp) >= 50:
            assert row.fpr_low == approx(row.fpr - 1.96 * std_error, abs=std_error / 2)
            assert row.fpr_high == approx(row.fpr + 1.96 * std_error, abs=std_error / 2)
