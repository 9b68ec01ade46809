"""Tests for logistic regression convergence and edge cases."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pytest import approx

from plumbline.kernels.newton import NewtonSolver, fit_balanced, log_loss_sums
from plumbline.models.logistic import fit_logistic
from plumbline.models.preparation import fit_scaler, with_balanced_weights
from plumbline.operators.features import to_cells
from plumbline.operators.splitting import IS_TRAIN, train_cells
from plumbline.plans import inputs
from tests.plain_numpy import ALL_FEATURES, minimize_log_loss, load_train_test_split
from tests.support import make_model_input_df, to_pandas


def test_fit_matches_mllib_on_unaggregated_rows(spark, awkward_dir):
    split_df = inputs.load_split_rows(spark, awkward_dir)
    train_df = split_df.where(IS_TRAIN)
    scaled_df = with_balanced_weights(train_df).withColumns(
        fit_scaler(train_df).scaled()
    )
    mllib_model = LogisticRegression(
        weightCol="weight",
        regParam=1 / train_df.count(),
        standardization=False,
        tol=1e-7,
    ).fit(
        VectorAssembler(inputCols=ALL_FEATURES, outputCol="features").transform(
            scaled_df
        )
    )
    model = fit_logistic(train_cells(split_df))
    assert model.coefs == approx(list(mllib_model.coefficients), abs=1e-4)
    assert model.intercept == approx(mllib_model.intercept, abs=1e-4)


def test_constant_features_have_unit_scale_and_zero_coefficient(spark):
    df = make_model_input_df(
        spark,
        [(case_id, int(case_id % 3 == 0), "a", 20 + case_id) for case_id in range(30)],
    )
    model = fit_logistic(
        to_cells(df.withColumn("prior_crime_density", df.age * 0 + 0.1))
    )
    assert model.scales[1:] == (1.0,) * 8
    assert model.coefs[1:] == (0.0,) * 8


def test_fit_returns_none_for_single_class(spark):
    assert (
        fit_logistic(
            to_cells(make_model_input_df(spark, [(1, 0, "a", 20), (2, 0, "a", 30)]))
        )
        is None
    )


def test_newton_converges_with_separable_classes_and_outlier():
    features = np.array([[*range(40), 2e9]], float).T
    labels = (features[:, 0] >= 30).astype(int)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    expected = minimize_log_loss(
        (features - features.mean()) / features.std(), labels, weights, c=100
    )
    assert fit_balanced(features, labels, 1 - labels, c=100) == approx(
        expected, abs=1e-6
    )


def test_newton_backtracks_when_step_overshoots():
    design_matrix = np.array([[-1.0, 1.0], [1.0, 1.0]])
    weights = np.ones(2)
    solver = NewtonSolver(np.eye(1) * 1e-6)
    solver.point = np.array([6.0, 0.0])
    while not solver.done:
        solver.advance(log_loss_sums(design_matrix, weights, weights, solver.point))
    assert solver.point == approx([0, 0], abs=1e-8)
