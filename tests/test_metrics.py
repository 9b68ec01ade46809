"""Tests for rank statistics and calibration: known values, error bounds and range partitioning."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from plumbline.kernels.isotonic import pool_adjacent_violators
from plumbline.operators import calibration, metrics, ordering
from plumbline.plans import evaluation
from plumbline.sources.tables import create_local_df
from tests.support import (
    index_by_key,
    group_rows_by,
    get_reference_pandas_df,
    to_pandas,
)

SCORED_SCHEMA = "run_id string, label int, probability double"


@pytest.fixture
def short_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 20)
    monkeypatch.setattr(calibration, "RANGES_PER_MERGE", 4)


def reference_isotonic_regression(positives, counts):
    """Compute the isotonic fit with the max-min formula over interval positive rates."""
    cum_positives = np.append(0, np.cumsum(positives))
    cum_counts = np.append(0, np.cumsum(counts))
    fitted = np.zeros(len(counts))
    for start in range(len(counts)):
        rates = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


def test_auc_and_f1_match_known_values(spark):
    rows = zip("rrrrrr", [0, 0, 1, 0, 1, 1], [0.1, 0.4, 0.4, 0.6, 0.7, 0.9])
    result = metrics.headline_metrics(
        create_local_df(spark, rows, SCORED_SCHEMA)
    ).first()
    assert tuple(result) == approx((6, 5 / 6, 2 / 3))


def test_auc_does_not_overflow_on_large_counts(spark):
    large_count = 4 * 10**12
    score_counts = [
        (0.2, large_count, 3 * large_count),
        (0.8, 3 * large_count, large_count),
    ]
    df = create_local_df(
        spark, score_counts, "probability double, positives bigint, negatives bigint"
    )
    assert metrics.roc_auc(df).first().roc_auc == approx(0.75)


def test_z_score_is_null_when_ranking_matches_baseline(spark):
    rows = [
        ("r", case_id % 3 == 0, case_id % 7 / 7, case_id % 7) for case_id in range(50)
    ]
    rows = [(run_id, int(label), *scores) for run_id, label, *scores in rows]
    paired_df = create_local_df(spark, rows, f"{SCORED_SCHEMA}, decile int")
    result = metrics.paired_auc_test(paired_df, ["run_id"], "decile").first()
    assert (result.std_error, result.z) == (0.0, None)


def test_approximate_auc_bounds_contain_exact_auc(spark, data_dir):
    exact = (
        get_reference_pandas_df("roc_auc", data_dir)
        .query("scope == 'all'")
        .dropna(subset="roc_auc")
    )
    result = index_by_key(evaluation.approx_roc_auc(spark, data_dir), "run_id")
    assert set(result) == set(exact.run_id)
    for run in exact.itertuples():
        row = result[run.run_id]
        assert (row.positives, row.negatives) == (run.positives, run.negatives)
        assert row.approx_auc == approx(run.roc_auc, abs=0.002)
        assert row.auc_low - 1e-12 <= run.roc_auc <= row.auc_high + 1e-12
        assert (
            0
            <= row.auc_low
            <= row.approx_auc
            <= row.auc_high
            <= min(row.auc_low + 0.004, 1)
        )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    result = index_by_key(
        evaluation.approx_score_quantiles(spark, data_dir), "run_id", "race", "pct"
    )
    for run_id, predictions in get_reference_pandas_df(
        "usable_predictions", data_dir
    ).groupby("run_id"):
        for group, group_predictions in group_rows_by(predictions, "race").items():
            scores = np.sort(group_predictions.y_prob)
            for percentile in (1, 5, 25, 50, 75, 95, 99):
                row = result.pop((run_id, group, percentile))
                ranks = np.flatnonzero(scores == row.score) + 1
                assert row.n == len(scores)
                assert (
                    np.abs(ranks - row.n * percentile / 100).min() <= row.n / 5000 + 1
                )
    assert not result


@pytest.mark.parametrize("ranges", ["one", "many"])
def test_isotonic_calibration_matches_reference(spark, awkward_dir, request, ranges):
    if ranges == "many":
        request.getfixturevalue("short_ranges")
    result = to_pandas(evaluation.isotonic_calibration(spark, awkward_dir))
    for run_id, predictions in get_reference_pandas_df(
        "usable_predictions", awkward_dir
    ).groupby("run_id"):
        score_counts = (
            predictions.groupby("y_prob").y_true.agg(["size", "sum"]).reset_index()
        )
        fitted = result[result.run_id == run_id].sort_values("y_prob")
        np.testing.assert_array_equal(
            fitted[["y_prob", "n", "positives"]], score_counts
        )
        expected = reference_isotonic_regression(
            score_counts["sum"], score_counts["size"]
        )
        np.testing.assert_allclose(fitted.calibrated, expected)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(any), min_size=1)
)
def test_pool_adjacent_violators_matches_reference(label_counts):
    positives, negatives = np.array(label_counts).T
    counts = positives + negatives
    block_starts = pool_adjacent_violators(positives, counts)
    rates = np.add.reduceat(positives, block_starts) / np.add.reduceat(
        counts, block_starts
    )
    fitted = np.repeat(rates, np.diff([*block_starts, len(counts)]))
    np.testing.assert_allclose(fitted, reference_isotonic_regression(positives, counts))
