"""Tree traversal and split finding using histograms that can be summed across tasks.

A histogram holds several sums for each node, feature and bin. The first is the target sum and the
second is the total weight. Splits are ranked by how much they reduce the squared error of the
target. For a 0/1 target this is equivalent to the Gini criterion.
"""

from typing import NamedTuple

import numpy as np

LEAF = -1
_MIN_GAIN_PER_WEIGHT = 1e-14


class SplitConditions(NamedTuple):
    """The test `value > threshold` per tree and node. The root is 1; n has children 2n, 2n + 1."""

    feature: np.ndarray
    threshold: np.ndarray

    def reached(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row of `values` in each tree."""
        num_trees, width = self.feature.shape
        nodes = np.ones((num_trees, len(values)), np.intp)
        tree_offsets = np.arange(num_trees)[:, None] * width
        row_offsets = np.arange(len(values)) * values.shape[1]
        for _ in range(width.bit_length() - 2):
            feature = self.feature.take(tree_offsets + nodes)
            go_right = values.take(row_offsets + feature) > self.threshold.take(
                tree_offsets + nodes
            )
            nodes += (nodes + go_right) * (feature != LEAF)
        return nodes


class Splits(NamedTuple):
    """Best split per node: whether to split, the feature, the last left bin, and the child sums."""

    worthwhile: np.ndarray
    choice: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    right: np.ndarray


def histogram(bins: np.ndarray, stats: np.ndarray, num_bins: int) -> np.ndarray:
    """Build a histogram of `num_bins` bins by adding each row's `stats` to each of its `bins`."""
    sums = [
        np.bincount(bins.ravel(), np.repeat(stat, bins.shape[1]), num_bins)
        for stat in stats.T
    ]
    return np.stack(sums, axis=1)


def find_best_splits(hist: np.ndarray) -> Splits:
    """Find each node's best split in a (node, feature, bin, sum) histogram; first index on ties."""
    left = hist.cumsum(axis=2)
    right = np.zeros_like(left)
    right[:, :, :-1] = hist[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1]
    weight = left[..., 1] + right[..., 1]
    product = left[..., 1] * right[..., 1]
    diff = left[..., 0] * right[..., 1] - right[..., 0] * left[..., 1]
    gain = np.divide(
        diff**2, product * weight**2, out=np.zeros_like(weight), where=product > 0
    )
    feature_idx, last_bin = np.divmod(
        gain.reshape(len(gain), -1).argmax(axis=1), hist.shape[2]
    )
    best = np.arange(len(hist)), feature_idx, last_bin
    return Splits(
        gain[best] > _MIN_GAIN_PER_WEIGHT,
        feature_idx,
        last_bin,
        left[best],
        right[best],
    )
