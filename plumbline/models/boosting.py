"""Gradient-boosted trees for log loss, using about one pass over the cells per tree.

Growing a tree takes one pass per level, and on a cluster the overhead of a pass outweighs its
computation. Training is therefore pipelined: each pass starts a new tree and adds a level to all
unfinished ones. Each tree fits the current residuals of all earlier trees, which are complete by
the time its final splits and leaf values are set.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plumbline.kernels.splits import LEAF, find_best_splits, histogram
from plumbline.models.trees import MAX_BINS, Nodes, TreeModel, bin_cells
from plumbline.operators.metrics import class_sums
from plumbline.schema import FEATURES
from plumbline.sources.workspace import checkpoint

# Add finished trees to the checkpointed margins in batches of this size to keep passes fast.
TREES_PER_CHECKPOINT = 40
# Terms are rounded to multiples of this so that sums do not depend on the order of addition.
_QUANTIZATION_STEP = 2.0**-26


def fit_boosting(
    cells: DataFrame,
    features: Sequence[str] = FEATURES,
    n_estimators: int = 200,
    learning_rate: float = 0.1,
    max_depth: int = 4,
) -> TreeModel | None:
    """Fit boosted trees on materialised cells, or return None if there are no rows.

    All rows have equal weight. Splits are fitted to the residuals, and each leaf value is a Newton
    step scaled by `learning_rate`. Training uses no random sampling.
    """
    positives, negatives = cells.agg(*class_sums()).first()
    if positives is None:
        return None
    intercept = math.log((positives + 0.5) / (negatives + 0.5))
    binned = bin_cells(cells, features)
    nodes = Nodes.blank(n_estimators, max_depth)
    blocks = binned.blocks.withColumn("margins", lit(np.float64(intercept).tobytes()))
    n_checkpointed = 0

    for step in range(n_estimators + max_depth - 1):
        active_trees = range(max(step - max_depth + 1, 0), min(step + 1, n_estimators))
        if active_trees.start - n_checkpointed == TREES_PER_CHECKPOINT:
            blocks = _update_margins(
                blocks, len(features), nodes, slice(n_checkpointed, active_trees.start)
            )
            n_checkpointed = active_trees.start
        depths = [step - tree for tree in active_trees]
        histograms = _histograms(
            blocks,
            len(features),
            nodes,
            slice(n_checkpointed, active_trees.stop),
            depths,
        )
        for tree, depth, tree_histogram in zip(active_trees, depths, histograms):
            _add_level(nodes, tree, depth, tree_histogram, learning_rate)
    return TreeModel(tuple(features), binned.in_feature_units(nodes), True, intercept)


def _add_level(
    nodes: Nodes, tree: int, depth: int, sums: np.ndarray, learning_rate: float
) -> None:
    """Split the leaves at `depth` and update all leaf values from the per-node histograms."""

    def set_leaves(node_ids: np.ndarray, totals: np.ndarray) -> None:
        residual, counts, hessian = totals.T
        nodes.value[tree, node_ids] = (
            learning_rate * residual / np.maximum(hessian, _QUANTIZATION_STEP)
        )
        nodes.cover[tree, node_ids] = counts

    node_ids = np.flatnonzero(sums[:, 0, :, 1].any(axis=1))
    best = find_best_splits(sums[node_ids])
    set_leaves(node_ids, best.left + best.right)
    is_split = best.worthwhile & (node_ids >= 2**depth)
    nodes.feature[tree, node_ids] = np.where(is_split, best.choice, LEAF)
    nodes.threshold[tree, node_ids] = best.last_bin
    set_leaves(2 * node_ids[is_split], best.left[is_split])
    set_leaves(2 * node_ids[is_split] + 1, best.right[is_split])


def _histograms(
    blocks: DataFrame, width: int, nodes: Nodes, trees: slice, depths: Sequence[int]
) -> list[np.ndarray]:
    """Sum residuals, row counts and Hessians by node, feature and bin.

    Returns one histogram for each of the last `len(depths)` trees in `trees`.
    """
    branches = nodes.branches(trees)
    values = nodes.value[trees].copy()
    sizes = [2 ** (depth + 1) * width * MAX_BINS for depth in depths]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((size, 3)) for size in sizes]
        for row in (row for batch in batches for row in batch.to_pylist()):
            cells = np.frombuffer(row["cells"]).reshape(-1, 2 + width)
            positives = cells[:, 0]
            counts = cells[:, :2].sum(axis=1)
            bins = cells[:, 2:].astype(np.intp)
            leaves = branches.reached(bins)
            outputs = np.take_along_axis(values, leaves, axis=1)
            for tree, total in enumerate(sums, len(values) - len(sums)):
                margin = np.frombuffer(row["margins"]) + outputs[:tree].sum(axis=0)
                p = 0.5 + 0.5 * np.tanh(margin / 2)
                terms = np.column_stack(
                    [positives - counts * p, counts, counts * p * (1 - p)]
                )
                slots = (
                    leaves[tree, :, None] * width + np.arange(width)
                ) * MAX_BINS + bins
                total += histogram(
                    slots,
                    np.rint(terms / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
                    len(total),
                )
        sums = np.concatenate(sums)
        used_slots = np.flatnonzero(sums[:, 1])
        yield pa.record_batch(
            {"slots": [used_slots.tobytes()], "sums": [sums[used_slots].tobytes()]}
        )

    total = np.zeros((sum(sizes), 3))
    for slots, sums in blocks.mapInArrow(
        build_histograms, "slots binary, sums binary"
    ).collect():
        total[np.frombuffer(slots, np.intp)] += np.frombuffer(sums).reshape(-1, 3)
    return [
        part.reshape(-1, width, MAX_BINS, 3)
        for part in np.split(total, np.cumsum(sizes)[:-1])
    ]


def _update_margins(
    blocks: DataFrame, width: int, nodes: Nodes, trees: slice
) -> DataFrame:
    branches = nodes.branches(trees)
    values = nodes.value[trees].copy()

    def add_tree_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = []
            for row in batch.to_pylist():
                bins = np.frombuffer(row["cells"]).reshape(-1, 2 + width)[:, 2:].copy()
                outputs = np.take_along_axis(values, branches.reached(bins), axis=1)
                margins.append(
                    (np.frombuffer(row["margins"]) + outputs.sum(axis=0)).tobytes()
                )
            yield batch.drop_columns("margins").append_column(
                "margins", pa.array(margins)
            )

    return checkpoint(
        blocks.mapInArrow(add_tree_outputs, "block int, cells binary, margins binary")
    )
