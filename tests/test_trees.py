"""Tests for the end-to-end training job with full-size ensembles and exact TreeSHAP values."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from pytest import approx

from plumbline.kernels.splits import LEAF
from plumbline.models import boosting
from plumbline.models.boosting import fit_boosting
from plumbline.models.forest import fit_forest
from plumbline.models.registry import BOOSTING, FOREST, LOGISTIC, Registry
from plumbline.models.tree_explanation import compute_tree_shap
from plumbline.models.trees import bin_cells
from plumbline.operators.features import to_cells
from plumbline.operators.splitting import IS_TEST, train_cells
from plumbline.plans import explanations, inputs, training
from plumbline.session import run_concurrently
from plumbline.sources.store import Store
from tests.plain_numpy import ALL_FEATURES, sigmoid, load_train_test_split
from tests.support import assert_same_rows, index_by_key, make_model_input_df, to_pandas


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("modelling"))


@pytest.fixture(scope="module")
def results(spark, sample_dir, store):
    return run_concurrently(
        spark,
        lambda: index_by_key(
            training.train_and_audit(spark, sample_dir, store.root), "run_name", "race"
        ),
        lambda: to_pandas(explanations.tree_explanations(spark, sample_dir)),
        lambda: training.train_random_forest(spark, sample_dir).toArrow(),
        lambda: training.train_gradient_boosting(spark, sample_dir).toArrow(),
    )


@pytest.fixture(scope="module")
def runs(store, results):
    return index_by_key(Registry(store).runs(), "run_name")


@pytest.fixture(scope="module")
def predictions(store, runs):
    tables = {
        name: store.table(f"runs/{run.run_id}/predictions")
        for name, run in runs.items()
    }
    return {name: table.read() for name, table in tables.items()}


def test_tree_ensemble_auc_is_comparable_to_logistic_regression(runs):
    assert runs[LOGISTIC.name].roc_auc > 0.65
    for recipe in (FOREST, BOOSTING):
        assert runs[recipe.name].roc_auc > runs[LOGISTIC.name].roc_auc - 0.03


def test_tree_training_is_deterministic_with_fixed_seed(results, predictions):
    assert_same_rows(results[2], predictions[FOREST.name])
    assert_same_rows(results[3], predictions[BOOSTING.name])


@pytest.mark.parametrize("recipe", [FOREST, BOOSTING], ids=lambda recipe: recipe.name)
def test_reloaded_model_reproduces_predictions(
    spark, sample_dir, store, runs, predictions, recipe
):
    model = Registry(store).load(runs[recipe.name].run_id)
    assert (
        model.tree_count == json.loads(runs[recipe.name].params)["n_estimators"] == 200
    )
    scored_df = model.score(inputs.load_split_rows(spark, sample_dir).where(IS_TEST))
    columns = ["id", "probability"]
    assert_same_rows(
        scored_df.select(columns), predictions[recipe.name].select(columns)
    )


@pytest.mark.parametrize(
    ("recipe", "unit"), [(FOREST, "probability"), (BOOSTING, "log_odds")]
)
def test_shap_values_and_base_value_sum_to_model_output(
    results, predictions, recipe, unit
):
    shap_pdf = results[1][results[1].run_name == recipe.name]
    scores = (
        to_pandas(predictions[recipe.name]).set_index("id").probability.sort_index()
    )
    output = shap_pdf.groupby("id").phi.sum() + shap_pdf.base_value.iloc[0]
    assert set(shap_pdf.unit) == {unit}
    assert len(shap_pdf) == 9 * len(scores)
    np.testing.assert_allclose(
        sigmoid(output) if unit == "log_odds" else output, scores, atol=1e-9
    )


def tree_conditional_expectation(nodes, tree, node, row, known_features):
    """Return a tree's expected output given the known features.

    At splits on unknown features, average both children weighted by cover (training weight).
    """
    feature = nodes.feature[tree, node]
    children = (2 * node, 2 * node + 1)
    if feature == LEAF:
        return nodes.value[tree, node]
    if feature in known_features:
        child = children[int(row[feature] > nodes.threshold[tree, node])]
        return tree_conditional_expectation(nodes, tree, child, row, known_features)
    weighted_outputs = [
        nodes.cover[tree, child]
        * tree_conditional_expectation(nodes, tree, child, row, known_features)
        for child in children
    ]
    return sum(weighted_outputs) / nodes.cover[tree, node]


@pytest.mark.parametrize("fit", [fit_forest, fit_boosting])
def test_tree_ensembles_learn_nonlinear_age_effect(spark, fit):
    def make_labeled_df(ages):
        rows = [
            (case_id, int(30 <= age < 40), None, age)
            for case_id, age in enumerate(ages)
        ]
        return make_model_input_df(spark, rows)

    train_df = make_labeled_df([*range(20, 50)] * 10 + [35] * 150 + [-3, 2**31 - 1])
    scored_df = fit(to_cells(train_df), n_estimators=10).score(
        make_labeled_df([0, 25.2, 31.7, 38.1, 44.4, 118])
    )
    assert all((row.probability > 0.5) == row.label for row in scored_df.collect())


def test_forest_scoring_and_shap_handle_two_rows_of_one_class(spark):
    df = make_model_input_df(spark, [(1, 1, "a", 20), (2, 1, "a", 30)])
    model = fit_forest(to_cells(df), n_estimators=30)
    assert [row.probability for row in model.score(df).collect()] == approx([1, 1])
    for row in compute_tree_shap(df, model).collect():
        assert (row.phi, row.base_value) == approx((0, 1))


def make_cells_df(spark, count, **features):
    """Build `count` cells from SQL expressions over a zero-based `id`; features default to 0."""
    column_exprs = (
        {name: "0" for name in ALL_FEATURES}
        | {"positives": "1", "negatives": "1"}
        | features
    )
    dtypes = {
        name: "double" if name in ALL_FEATURES else "bigint" for name in column_exprs
    }
    return spark.range(count).select(
        *[
            expr(column_exprs[name]).cast(dtypes[name]).alias(name)
            for name in column_exprs
        ]
    )


def test_large_cell_bootstrap_weights_match_row_level_sampling(spark):
    cells_df = make_cells_df(spark, 1, positives="5000", negatives="5000")
    sample_sizes = fit_forest(cells_df, max_depth=1).nodes.cover[:, 1]
    assert sample_sizes.mean() == approx(10_000, rel=0.005)
    assert sample_sizes.std() == approx(100, rel=0.2)


def test_forest_samples_three_non_constant_features_per_split(spark):
    # Age determines the label; three other features are noise, and five are constant.
    noise_features = {
        name: f"(id div {2 << bit}) % 2" for bit, name in enumerate(ALL_FEATURES[1:4])
    }
    label_counts = {"positives": "100 * (id % 2)", "negatives": "100 * (1 - id % 2)"}
    cells_df = make_cells_df(spark, 16, age="id % 2", **label_counts, **noise_features)
    root_features = fit_forest(cells_df, n_estimators=1000, max_depth=1).nodes.feature[
        :, 1
    ]
    assert np.mean(root_features == 0) == approx(3 / 4, abs=0.04)
    assert set(root_features) <= {0, 1, 2, 3}


def test_boosted_stumps_match_row_level_reference(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 3)
    rng = np.random.default_rng(1)
    ages = rng.integers(18, 48, 500)
    labels = (rng.random(500) < sigmoid(np.sin(ages / 4))).astype(int)
    margins = np.full(500, np.log((labels.sum() + 0.5) / (500.5 - labels.sum())))
    for _ in range(8):
        p = sigmoid(margins)
        splits = [(ages <= age, ages > age) for age in np.unique(ages)[:-1]]
        best_split = max(
            splits,
            key=lambda masks: sum((labels - p)[m].sum() ** 2 / m.sum() for m in masks),
        )
        for mask in best_split:
            margins[mask] += 0.1 * (labels - p)[mask].sum() / (p * (1 - p))[mask].sum()

    df = make_model_input_df(
        spark, list(zip(range(500), labels.tolist(), [None] * 500, ages.tolist()))
    )
    scored_df = fit_boosting(to_cells(df), n_estimators=8, max_depth=1).score(df)
    assert list(to_pandas(scored_df).sort_values("id").probability) == approx(
        sigmoid(margins)
    )


def test_bin_cells_uses_multiple_partitions_for_small_input(spark):
    blocks_df = bin_cells(make_cells_df(spark, 100, age="id"), ALL_FEATURES).blocks
    assert blocks_df.select(spark_partition_id()).distinct().count() > 1
