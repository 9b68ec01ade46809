"""Exact path-dependent Shapley values of a tree ensemble (Lundberg, Erion and Lee, 2018).

The ensemble output is a sum over leaves. Each leaf contributes its value times one factor per
feature on its path. For a known feature, the factor is 1 if the row is inside the leaf's interval
and 0 otherwise. For an unknown feature, it is the cover fraction: the fraction of training weight
that followed the path. The Shapley values of such a product are integrals of polynomials
(Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from typing import NamedTuple

import numpy as np

# Leaves are processed in chunks to limit the working arrays to about this many elements.
_CHUNK_CELLS = 1_000_000


class Leaves(NamedTuple):
    """Leaf values, with the interval (low, high] and cover fraction for each leaf and feature."""

    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def expected_output(leaves: Leaves) -> float:
    """Return the base value: the ensemble's expected output when no feature is known."""
    return float(leaves.value @ leaves.share.prod(axis=1))


def shapley_values(leaves: Leaves, rows: np.ndarray) -> np.ndarray:
    """Compute each row's feature contributions, which sum to its output minus `expected_output`."""
    phi = np.zeros(rows.shape)
    on_path = np.isfinite(leaves.low) | np.isfinite(leaves.high)
    feature_sets, leaf_set_ids = np.unique(on_path, axis=0, return_inverse=True)
    for set_id, feature_mask in enumerate(feature_sets):
        dim = int(feature_mask.sum())
        if not dim:
            continue
        points, point_ids = np.unique(
            rows[:, feature_mask], axis=0, return_inverse=True
        )
        leaf_ids = np.flatnonzero(leaf_set_ids == set_id)
        num_chunks = 1 + len(leaf_ids) * max(len(points), 2**dim) * dim // _CHUNK_CELLS
        total = np.zeros(points.shape)
        for chunk in np.array_split(leaf_ids, min(num_chunks, len(leaf_ids))):
            low, high, cover = (
                field[np.ix_(chunk, feature_mask)] for field in leaves[1:]
            )
            table = _contribution_table(cover) * leaves.value[chunk, None, None]
            indices = (
                _interval_bitmask(low, high, points)
                + (np.arange(len(chunk)) << dim)[:, None]
            )
            total += table.reshape(-1, dim).take(indices, axis=0).sum(axis=0)
        phi[:, feature_mask] += total[point_ids]
    return phi


def _interval_bitmask(
    low: np.ndarray, high: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return a bitmask per leaf and point, with bit k set if feature k is inside the interval."""
    dim = points.shape[1]
    bits = np.zeros((len(low), len(points)), np.min_scalar_type(2**dim - 1))
    for k, values in enumerate(np.ascontiguousarray(points.T)):
        inside = (low[:, k, None] < values) & (values <= high[:, k, None])
        bits += inside * bits.dtype.type(1 << k)
    return bits


def _contribution_table(cover: np.ndarray) -> np.ndarray:
    """Compute Shapley values by leaf, `_interval_bitmask` and feature, for leaf values of 1."""
    num_leaves, dim = cover.shape
    nodes, weights = np.polynomial.legendre.leggauss((dim + 1) // 2)
    p_known, weights = (nodes + 1) / 2, weights / 2
    outside = cover[:, :, None] * (1 - p_known)
    inside = outside + p_known

    product = np.ones((num_leaves, 1, len(p_known)))
    for k in range(dim):
        product = np.concatenate(
            [product * outside[:, [k]], product * inside[:, [k]]], axis=1
        )

    inside_term = product @ (weights * (1 - cover[:, :, None]) / inside).transpose(
        0, 2, 1
    )
    outside_term = product @ (weights / (1 - p_known))
    is_inside = np.arange(2**dim)[:, None] >> np.arange(dim) & 1
    return np.where(is_inside, inside_term, -outside_term[:, :, None])
