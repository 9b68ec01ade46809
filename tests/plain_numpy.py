"""Simple, unoptimized in-memory reference implementations of the library's numerical routines."""

import numpy as np
import pandas as pd

from plumbline.schema import FEATURES
from tests.support import get_reference_pandas_df

ALL_FEATURES = list(FEATURES)


def load_train_test_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test sets defined by the reference SQL."""
    splits_df = get_reference_pandas_df("stratified_split", data_dir)[["id", "split"]]
    df = (
        get_reference_pandas_df("assemble_features", data_dir)
        .merge(splits_df)
        .sort_values("id")
    )
    return df[df.split == "train"], df[df.split == "test"]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (signs.mean() + 1) / 2 if signs.size else np.nan


def minimize_log_loss(
    inputs: np.ndarray, target: np.ndarray, weights: np.ndarray, c: float
) -> np.ndarray:
    """Return the coefficients and intercept that minimize the L2-regularized log loss."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([1 / c] * inputs.shape[1] + [0])
    params = np.zeros(design.shape[1])
    for _ in range(200):
        probs = sigmoid(design @ params)
        gradient = design.T @ (weights * (probs - target)) + penalty @ params
        if np.abs(gradient).max() < 1e-8:
            return params
        hessian = (design.T * weights * probs * (1 - probs)) @ design + penalty
        params -= 0.7 * np.linalg.solve(hessian, gradient)
    raise AssertionError("The plain solver did not converge")


class ReferenceLogisticRegression:
    """Logistic regression on standardized features, class-balanced unless weights are given."""

    def __init__(self, df, features=ALL_FEATURES, target=None, weights=None, c=1.0):
        self.features = features
        values = df[features].to_numpy()
        self.means = values.mean(axis=0)
        self.scales = np.where(np.ptp(values, axis=0) == 0, 1, values.std(axis=0))
        target = np.asarray(df.label if target is None else target, int)
        if weights is None:
            weights = len(target) / (2 * np.bincount(target)[target])
        self.parameters = minimize_log_loss(
            self._scaled(df), target, np.asarray(weights), c
        )

    def probability(self, df) -> np.ndarray:
        *coefs, intercept = self.parameters
        return sigmoid((self._scaled(df) * coefs).sum(axis=1) + intercept)

    def _scaled(self, df) -> np.ndarray:
        return (df[self.features].to_numpy() - self.means) / self.scales
