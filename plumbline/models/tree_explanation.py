"""SHAP values for tree ensemble predictions."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from plumbline.functions.columns import explode_records
from plumbline.kernels.splits import LEAF
from plumbline.kernels.tree_shapley import Leaves, expected_output, shapley_values
from plumbline.models.trees import TreeModel, distinct_feature_vectors
from plumbline.operators.joins import lookup_join
from plumbline.schema import ID


def compute_tree_shap(df: DataFrame, model: TreeModel, key_col: str = ID) -> DataFrame:
    """Return one row per key and feature with its exact SHAP value `phi`.

    A key's SHAP values and `base_value` sum to the model output in `unit`: probability for a
    forest, log-odds for boosted trees. Each distinct feature vector is explained once. The leaves
    are broadcast; their number is bounded by the model's tree count and depth.
    """
    spark = df.sparkSession
    features = list(model.features)
    leaves = _extract_leaves(model)
    broadcast_leaves = spark.sparkContext.broadcast(tuple(leaves))

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            phi = shapley_values(Leaves(*broadcast_leaves.value), batch.to_numpy(float))
            yield batch.assign(phis=list(phi))

    vectors_df = distinct_feature_vectors(df, features)
    shap_df = vectors_df.mapInPandas(
        explain_batches, f"{vectors_df.schema.toDDL()}, phis array<double>"
    )
    contributions = explode_records(
        {
            "feature": name,
            "feature_value": col(name).cast("double"),
            "phi": expr(f"phis[{i}]"),
        }
        for i, name in enumerate(features)
    )
    return lookup_join(df.select(key_col, *features), shap_df, features).select(
        key_col,
        contributions,
        lit(model.intercept + expected_output(leaves)).alias("base_value"),
        lit("log_odds" if model.is_boosted else "probability").alias("unit"),
    )


def _extract_leaves(model: TreeModel) -> Leaves:
    """Collect the leaves, propagating feature bounds and cover fractions breadth-first."""
    nodes = model.nodes
    shape = (model.tree_count, len(model.features))
    tree, node = np.arange(model.tree_count), np.ones(model.tree_count, int)
    lower, upper, fraction = (
        np.full(shape, -np.inf),
        np.full(shape, np.inf),
        np.ones(shape),
    )
    levels = []
    while len(tree):
        is_leaf = nodes.feature[tree, node] == LEAF
        levels.append(
            (
                nodes.value[tree, node][is_leaf],
                lower[is_leaf],
                upper[is_leaf],
                fraction[is_leaf],
            )
        )
        parent_idx = np.repeat(np.flatnonzero(~is_leaf), 2)
        tree, parent, lower, upper, fraction = (
            arr[parent_idx] for arr in (tree, node, lower, upper, fraction)
        )
        row_idx = np.arange(len(tree))
        node, feature = 2 * parent + row_idx % 2, nodes.feature[tree, parent]
        threshold = nodes.threshold[tree, parent]
        left = row_idx[::2]
        right = row_idx[1::2]
        fraction[row_idx, feature] *= (
            nodes.cover[tree, node] / nodes.cover[tree, parent]
        )
        np.minimum.at(upper, (left, feature[left]), threshold[left])
        np.maximum.at(lower, (right, feature[right]), threshold[right])
    return Leaves(*map(np.concatenate, zip(*levels, strict=True)))
