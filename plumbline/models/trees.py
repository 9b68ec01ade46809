"""Tree ensembles: node storage, scoring and binning of the training cells.

Forests and boosted trees are grown level by level. In each pass, every task builds a histogram over
its partition, the histograms are merged, and only the selected splits are stored in the model.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from plumbline.functions.numbers import sigmoid
from plumbline.kernels.samples import as_matrix
from plumbline.kernels.splits import LEAF, SplitConditions
from plumbline.operators.joins import lookup_join
from plumbline.operators.ordering import running_totals
from plumbline.schema import CLASS_COUNT_COLUMNS, PROBABILITY
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import checkpoint, materialize

MAX_BINS = 64
CELLS_PER_BLOCK = 50_000
MIN_BLOCKS = 4
MAX_TASKS = 256


class Nodes(NamedTuple):
    """Each node's split condition, output value and training weight.

    Arrays are indexed by tree and node, with nodes numbered as in `SplitConditions`.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def blank(cls, num_trees: int, depth: int) -> "Nodes":
        """Allocate `num_trees` trees, each initialised to a single leaf with value 0."""
        shape = num_trees, 2 ** (depth + 1)
        return cls(np.full(shape, LEAF, np.int16), *(np.zeros(shape) for _ in range(3)))

    def branches(
        self, trees: slice = slice(None), depth: int | None = None
    ) -> SplitConditions:
        """Return the split conditions of the selected trees, for routing rows down to `depth`."""
        width = None if depth is None else 2 ** (depth + 1)
        return SplitConditions(
            self.feature[trees, :width].copy(), self.threshold[trees, :width].copy()
        )


@dataclass(frozen=True)
class TreeModel:
    """An ensemble whose intercept and leaf values sum to a probability, or log-odds if boosted."""

    features: tuple[str, ...]
    nodes: Nodes
    is_boosted: bool = False
    intercept: float = 0.0

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return len(self.nodes.value)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class `probability`, scoring each distinct feature vector only once."""
        features = list(self.features)
        intercept = self.intercept
        broadcast_nodes = df.sparkSession.sparkContext.broadcast(tuple(self.nodes[:3]))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = as_matrix(batch, features)
                output = np.full(len(batch), intercept)
                for feature, threshold, value in zip(*broadcast_nodes.value):
                    output += value[
                        SplitConditions(feature[None], threshold[None]).reached(matrix)[
                            0
                        ]
                    ]
                yield batch.append_column("output", pa.array(output))

        vectors_df = distinct_feature_vectors(df, features)
        scored_df = vectors_df.mapInArrow(
            score_batches, f"{vectors_df.schema.toDDL()}, output double"
        )
        probability = (
            sigmoid("output") if self.is_boosted else least("output", lit(1.0))
        )
        lookup_df = scored_df.select(*features, probability.alias(PROBABILITY))
        return lookup_join(df, lookup_df, features, "left")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as two tables: `nodes`, with one row per node, and then `model`."""
        is_used = self.nodes.cover > 0
        tree, node = np.nonzero(is_used)
        columns = {
            name: values[is_used] for name, values in self.nodes._asdict().items()
        }
        nodes_df = spark.createDataFrame(
            pa.table({"tree": tree, "node": node, **columns})
        )
        nodes_df.write.parquet(f"{path}/nodes")
        metadata = [(self.features, self.is_boosted, self.intercept)]
        schema = "features array<string>, is_boosted boolean, intercept double"
        create_local_df(spark, metadata, schema).write.parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model that `save` wrote to `path`."""
        metadata = spark.read.parquet(f"{path}/model").first()
        table = spark.read.parquet(f"{path}/nodes").toArrow()
        tree = table["tree"].to_numpy()
        node = table["node"].to_numpy()
        nodes = Nodes.blank(tree.max() + 1, int(node.max()).bit_length() - 1)
        for name, values in nodes._asdict().items():
            values[tree, node] = table[name].to_numpy()
        return cls(
            tuple(metadata.features), nodes, metadata.is_boosted, metadata.intercept
        )


class BinnedCells(NamedTuple):
    """Binned cells packed into (block, cells) rows, with each feature's upper bin thresholds.

    `cells` is a serialised matrix of doubles: the two class counts, then each feature's bin index.
    """

    blocks: DataFrame
    thresholds: np.ndarray

    @property
    def varying(self) -> np.ndarray:
        """The indices of the non-constant features."""
        return np.flatnonzero(np.isfinite(self.thresholds[:, 0]))

    def in_feature_units(self, nodes: Nodes) -> Nodes:
        """Convert split thresholds from bin indices to feature values."""
        thresholds = self.thresholds[nodes.feature, nodes.threshold.astype(int)]
        return nodes._replace(
            threshold=np.where(nodes.feature == LEAF, 0.0, thresholds)
        )


def bin_cells(cells: DataFrame, features: Sequence[str]) -> BinnedCells:
    """Bin materialised cells and pack them into checkpointed blocks for repeated passes.

    Blocks depend only on the cell values, so a given seed produces the same trees on any cluster
    and a retried task draws the same random numbers.
    """
    thresholds = _compute_bin_thresholds(cells, features)
    columns = [*CLASS_COUNT_COLUMNS, *features]

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        matrix = as_matrix(table, columns)
        matrix = matrix[np.lexsort(matrix.T)]
        for col_idx, bin_edges in enumerate(thresholds, len(CLASS_COUNT_COLUMNS)):
            matrix[:, col_idx] = np.searchsorted(bin_edges, matrix[:, col_idx])
        return pa.table({"block": [key[0]], "cells": [matrix.tobytes()]})

    num_blocks = max(math.ceil(cells.count() / CELLS_PER_BLOCK), MIN_BLOCKS)
    blocks_df = (
        cells.withColumn("block", pmod(xxhash64(*features), num_blocks).cast("int"))
        .repartitionById(min(num_blocks, MAX_TASKS), "block")
        .groupBy("block")
        .applyInArrow(pack_block, "block int, cells binary")
    )
    return BinnedCells(checkpoint(blocks_df), thresholds)


def distinct_feature_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the distinct feature vectors that have no missing values.

    The result is small but expensive to process, so it is repartitioned across all cores.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    vectors_df = df.select(*features).dropna().distinct()
    return vectors_df.repartition(num_partitions, *features).sortWithinPartitions(
        *features
    )


def _compute_bin_thresholds(cells: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the midpoints between at most `MAX_BINS` bins per feature, padded with infinity.

    A value is binned by the mean of its quantiles among distinct values and among cells. This gives
    low-cardinality features one bin per value, and others the finest bins where cells are densest.
    """
    feature_values = posexplode(array(*features).cast("array<double>")).alias(
        "feature", "x"
    )
    counts_df = (
        cells.select(feature_values)
        .groupBy("feature", "x")
        .count()
        .withColumn("one", lit(1))
    )
    ranked_df = running_totals(
        materialize(counts_df), ["feature"], "x", ["one", "count"]
    )
    quantile = expr("(one_below / one_total + count_below / count_total) / 2")
    bin_ranges = (
        ranked_df.groupBy("feature", floor(quantile * MAX_BINS))
        .agg(F.min("x"), F.max("x"))
        .collect()
    )
    thresholds = np.full((len(features), MAX_BINS), np.inf)
    for feature_idx, bin_edges in enumerate(thresholds):
        mins, maxes = np.array(
            sorted(row[2:] for row in bin_ranges if row.feature == feature_idx)
        ).T
        midpoints = maxes[:-1] / 2 + mins[1:] / 2
        bin_edges[: len(midpoints)] = np.where(
            midpoints < mins[1:], midpoints, maxes[:-1]
        )
    return thresholds
