"""FTRL-Proximal logistic regression (McMahan et al., 2013) on sparse binary features.

Examples are hash-partitioned into shards. In each pass, every shard starts from the global state
and trains on one example at a time, then Spark merges the updates. Shard assignment and example
order are derived from hashes, so reruns and task retries produce the same model.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, pmod

from plumbline.llm.arrays import splitmix64


@dataclass(frozen=True)
class Ftrl:
    """Trainer with per-coordinate learning rate `alpha / (beta + sqrt(sum of squared gradients))`.

    Each example is seen `passes * epochs_per_pass` times. `l1` keeps small weights at exactly 0.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    passes: int = 4
    epochs_per_pass: int = 3
    examples_per_shard: int = 5000

    def fit(self, examples: DataFrame, width: int) -> np.ndarray:
        """Fit the weights of `width` features on materialised (lot, label, features) rows.

        `lot` is a hash of the example, and `features` lists the distinct active feature indices.
        """
        n_shards = max(math.ceil(examples.count() / self.examples_per_shard), 1)
        sharded = examples.withColumn("shard", pmod("lot", n_shards).cast("int"))
        by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
        z, n = np.zeros(width), np.zeros(width)
        for pass_index in range(self.passes):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(
                (z, n, pass_index)
            )
            updates = by_shard.applyInArrow(
                lambda shard: self._train_shard(shard, *broadcast_state.value),
                "feature long, gradient double, squares double, centre double",
            )
            # Average each feature's update over the shards that saw it. Aggregate as decimals
            # so that the result does not depend on summation order.
            means = [
                avg(col(name).cast("decimal(28, 12)")) for name in updates.columns[1:]
            ]
            merged = updates.groupBy("feature").agg(
                *[mean.cast("double") for mean in means]
            )
            updated_features, gradient, squared_gradients, centre = (
                column.to_numpy() for column in merged.toArrow().columns
            )
            broadcast_state.destroy()
            self.update(z, n, updated_features, gradient, squared_gradients, centre)
        return self.weights(z, n)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the accumulators `z` and `n`."""
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, z, n, features, gradient, squared_gradients, weights) -> None:
        """Update `z` and `n` in place with a gradient evaluated at `weights`."""
        old_n = n[features]
        n[features] = new_n = old_n + squared_gradients
        z[features] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )

    def _train_shard(
        self, shard: pa.Table, z: np.ndarray, n: np.ndarray, pass_index: int
    ) -> pa.Table:
        """Train on one shard and return the result as a single equivalent update."""
        feature_lists = shard["features"].to_numpy()
        example_hashes = shard["lot"].to_numpy()
        labels = shard["label"].to_numpy()
        local_z = z.copy()
        local_n = n.copy()
        gradient_sums = np.zeros(len(z))
        for epoch in range(
            pass_index * self.epochs_per_pass, (pass_index + 1) * self.epochs_per_pass
        ):
            for row in np.argsort(splitmix64(example_hashes + epoch)):
                features = feature_lists[row].astype(np.intp)
                weights = self.weights(local_z[features], local_n[features])
                gradient = sigmoid(weights.sum()) - labels[row]
                self.update(local_z, local_n, features, gradient, gradient**2, weights)
                gradient_sums[features] += gradient
        sigma = (np.sqrt(local_n) - np.sqrt(n)) / self.alpha
        updated_features = np.flatnonzero(sigma > 1e-9)
        centres = (gradient_sums - (local_z - z))[updated_features] / sigma[
            updated_features
        ]
        columns = [
            updated_features,
            gradient_sums[updated_features],
            (local_n - n)[updated_features],
            centres,
        ]
        return pa.table(columns, ["feature", "gradient", "squares", "centre"])


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
