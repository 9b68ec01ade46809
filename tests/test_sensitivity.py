"""Tests for permutation importance and the row permutations it uses."""

import numpy as np
import pytest
from pytest import approx

from plumbline.operators import ordering, sensitivity
from plumbline.plans import inputs
from tests.support import index_by_key, to_sorted_tuples


def weighted_auc(labels, scores, weights):
    _, ranks = np.unique(scores.round(9), return_inverse=True)
    positives = np.bincount(ranks, weights * labels)
    negatives = np.bincount(ranks, weights * (1 - labels))
    return (
        positives
        @ (np.cumsum(negatives) - negatives / 2)
        / positives.sum()
        / negatives.sum()
    )


def test_permutation_importance_is_independent_of_partitioning(spark, awkward_dir):
    df = inputs.load_model_rows(spark, awkward_dir)
    model = inputs.load_saved_model(spark, awkward_dir)
    baseline, repartitioned = (
        index_by_key(sensitivity.permutation_importance(input_df, model), "feature")
        for input_df in (df, df.repartition(5))
    )
    assert {
        name: approx(row.auc_drop, abs=1e-12) for name, row in baseline.items()
    } == {name: row.auc_drop for name, row in repartitioned.items()}


def test_permutations_cover_all_rows_and_are_independent_of_range_size(
    spark, monkeypatch
):
    def collect_donor_pairs():
        return to_sorted_tuples(
            sensitivity.with_donors(spark.range(500), 2).select(
                "shuffle", "own.id", "donor.id"
            )
        )

    single_range_pairs = collect_donor_pairs()
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 20)
    assert collect_donor_pairs() == single_range_pairs
    first, second = np.array(single_range_pairs).reshape(2, 500, 3)
    assert sorted(first[:, 2]) == sorted(second[:, 2]) == list(range(500))
    assert (first[:, 2] == second[:, 2]).sum() < 10
