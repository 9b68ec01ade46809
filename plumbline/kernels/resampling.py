"""Seeded bootstrap resampling and feature sampling."""

from collections.abc import Sequence

import numpy as np


def bootstrap_rate_interval(
    successes: int, trials: int, num_resamples: int, confidence: float, seed: int
) -> tuple[float, float]:
    """Return a percentile bootstrap confidence interval for the rate `successes / trials`."""
    rates = (
        np.random.default_rng(seed).binomial(trials, successes / trials, num_resamples)
        / trials
    )
    tail = (1 - confidence) / 2
    low, high = np.quantile(rates, [tail, 1 - tail])
    return float(low), float(high)


def bootstrap_counts(counts: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Draw Poisson bootstrap row counts for groups of the given sizes."""
    return np.random.default_rng([0, *seed]).poisson(counts)


def sample_features(
    candidates: np.ndarray, num_nodes: int, max_features: int, seed: Sequence[int]
) -> np.ndarray:
    """Sample `max_features` candidate features per node, without replacement."""
    random_keys = np.random.default_rng([1, *seed]).random((num_nodes, len(candidates)))
    return candidates[random_keys.argsort(axis=1)[:, :max_features]]
