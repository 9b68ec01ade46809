"""A class-balanced random forest. Each pass over the cells grows every tree by one level.

A Poisson bootstrap samples each row Poisson(1) times, so the total for a cell of n rows is
Poisson(n). Sampling that total directly is equivalent, regardless of the row count.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.kernels.resampling import bootstrap_counts, sample_features
from plumbline.kernels.samples import as_matrix
from plumbline.kernels.splits import LEAF, SplitConditions, find_best_splits, histogram
from plumbline.models.preparation import summarize_cells
from plumbline.models.trees import MAX_BINS, BinnedCells, Nodes, TreeModel, bin_cells
from plumbline.schema import FEATURES, SEED

_CHILD_STAT_COLUMNS = ("left_positive", "left_cover", "right_positive", "right_cover")
_SPLITS_SCHEMA = """
    tree long, node long, feature long, last_bin long,
    left_positive double, left_cover double, right_positive double, right_cover double"""


def fit_forest(
    cells: DataFrame,
    features: Sequence[str] = FEATURES,
    n_estimators: int = 200,
    max_depth: int = 10,
    seed: int = SEED,
) -> TreeModel | None:
    """Fit a random forest on materialised cells, or return None if there are no rows.

    Each split considers sqrt(len(features)) non-constant features, or all of them if fewer exist.
    """
    summary = summarize_cells(cells, features)
    if not summary.rows:
        return None
    binned = bin_cells(cells, features)
    class_weights = summary.balanced_weights
    nodes = Nodes.blank(n_estimators, max_depth)
    # Fallback root statistics, used only when a tree's bootstrap sample is empty.
    nodes.value[:, 1], nodes.cover[:, 1] = (
        summary.positives * class_weights[0] / summary.rows,
        1,
    )

    for depth in range(max_depth):
        splits = _find_best_splits(
            binned, nodes.branches(depth=depth), depth, class_weights, seed
        )
        tree_ids, node_ids, feature, last_bin = (splits[i].to_numpy() for i in range(4))
        left, right = np.hsplit(as_matrix(splits, _CHILD_STAT_COLUMNS), 2)
        nodes.feature[tree_ids, node_ids], nodes.threshold[tree_ids, node_ids] = (
            feature,
            last_bin,
        )
        _set_node_stats(nodes, tree_ids, node_ids, left + right)
        if not (is_split := feature != LEAF).any():
            break
        for side, sums in enumerate([left, right]):
            _set_node_stats(
                nodes, tree_ids[is_split], 2 * node_ids[is_split] + side, sums[is_split]
            )
    averaged = nodes._replace(value=nodes.value / n_estimators)
    return TreeModel(tuple(features), binned.in_feature_units(averaged))


def _set_node_stats(
    nodes: Nodes, tree_ids: np.ndarray, node_ids: np.ndarray, sums: np.ndarray
) -> None:
    nodes.value[tree_ids, node_ids], nodes.cover[tree_ids, node_ids] = (
        sums[:, 0] / sums[:, 1],
        sums[:, 1],
    )


def _find_best_splits(
    binned: BinnedCells,
    branches: SplitConditions,
    depth: int,
    class_weights: tuple[float, float],
    seed: int,
) -> pa.Table:
    """Return the best split per node at `depth`. Sparse histograms are shuffled and summed by tree."""
    sc = binned.blocks.sparkSession.sparkContext
    branches_bc = sc.broadcast(tuple(branches))
    width = len(binned.thresholds)
    varying = binned.varying
    level_size = 2**depth
    candidates = varying if len(varying) else np.zeros(1, int)
    max_features = min(math.isqrt(width), len(candidates))

    def sample_node_features(tree: int) -> np.ndarray:
        return sample_features(
            candidates, level_size, max_features, (seed, tree, depth)
        )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            cells = np.frombuffer(row["cells"]).reshape(-1, 2 + width)
            bins, partials = cells[:, 2:].astype(np.intp), []
            for tree, (feature, threshold) in enumerate(zip(*branches_bc.value)):
                weighted_counts = (
                    bootstrap_counts(cells[:, :2], (seed, tree, row["block"]))
                    * class_weights
                )
                node_offsets = (
                    SplitConditions(feature[None], threshold[None]).reached(bins)[0]
                    - level_size
                )
                active = np.flatnonzero(
                    (node_offsets >= 0) & weighted_counts.any(axis=1)
                )
                sampled_bins = bins[
                    active[:, None], sample_node_features(tree)[node_offsets[active]]
                ]
                slots = (
                    node_offsets[active, None] * max_features + np.arange(max_features)
                ) * MAX_BINS + sampled_bins
                used_slots, inverse = np.unique(slots, return_inverse=True)
                positive_and_cover = weighted_counts[active].cumsum(axis=1)
                sums = histogram(
                    inverse.reshape(slots.shape), positive_and_cover, len(used_slots)
                )
                partials.append(
                    (tree, row["block"], used_slots.tobytes(), sums.tobytes())
                )
            yield pa.record_batch(
                list(map(list, zip(*partials))), ["tree", "block", "slots", "sums"]
            )

    def select_splits(key: tuple, partials: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        sums = np.zeros((level_size * max_features * MAX_BINS, 2))
        for partial in partials.sort_by("block").to_pylist():
            slots = np.frombuffer(partial["slots"], np.intp)
            sums[slots] += np.frombuffer(partial["sums"]).reshape(-1, 2)
        node_offsets = np.flatnonzero(sums.reshape(level_size, -1).any(axis=1))
        if not len(node_offsets):
            return pa.table({})
        best = find_best_splits(
            sums.reshape(level_size, max_features, MAX_BINS, 2)[node_offsets]
        )
        feature = np.where(
            best.worthwhile, sample_node_features(tree)[node_offsets, best.choice], LEAF
        )
        node_keys = {
            "tree": np.full(len(node_offsets), tree),
            "node": level_size + node_offsets,
        }
        child_stats = dict(zip(_CHILD_STAT_COLUMNS, [*best.left.T, *best.right.T]))
        return pa.table(
            {**node_keys, "feature": feature, "last_bin": best.last_bin, **child_stats}
        )

    histograms = binned.blocks.mapInArrow(
        build_histograms, "tree long, block long, slots binary, sums binary"
    )
    by_tree = histograms.repartition(sc.defaultParallelism, "tree").groupBy("tree")
    splits = by_tree.applyInArrow(select_splits, _SPLITS_SCHEMA).toArrow()
    branches_bc.destroy()
    return splits
