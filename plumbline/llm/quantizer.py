"""An inverted-list index with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

import math
from typing import NamedTuple

import numpy as np

CODEWORDS = 256
KMEANS_STEPS = 8
_CELLS_PER_STEP = 1 << 20


class Quantizer(NamedTuple):
    """An IVF-PQ quantizer.

    `centroids` has shape (lists, dimensions); `codebooks` has shape (subspaces, codewords, width).
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        width: int,
        seed: int,
        min_distance: float = 0.0,
    ) -> "Quantizer":
        """Train coarse centroids and codebooks on unit vectors, with `width`-dimensional subspaces.

        Centroids are more than `min_distance` apart, so dense clusters do not span many lists.
        """
        rng = np.random.default_rng(seed)
        sample = sample.astype(np.float32)
        centroids = _prune_close_centroids(_kmeans(sample, lists, rng), min_distance)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)[:, 0]]
        subspaces = _split_subspaces(residuals[: 32 * CODEWORDS], width)
        return cls(
            centroids,
            np.stack([_kmeans(subspace, CODEWORDS, rng) for subspace in subspaces]),
        )

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's nearest inverted lists by distance. Its assigned list is first."""
        return _nearest_centroids(
            unit_vectors.astype(np.float32), self.centroids, n_probes
        )

    def sufficient_probes(
        self, sample: np.ndarray, min_cosine: float, recall: float
    ) -> int:
        """Return the fewest probes that reach `recall` for pairs with similarity >= `min_cosine`.

        The target must be met both for such pairs within the sample and for synthetic pairs, made
        by rotating each vector in a random direction to a cosine similarity of `min_cosine`.
        """
        orthogonal = np.random.default_rng(0).normal(size=sample.shape)
        orthogonal -= (orthogonal * sample).sum(axis=1, keepdims=True) * sample
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        rotated = min_cosine * sample + math.sqrt(1 - min_cosine**2) * orthogonal
        nearest = self.probes(np.concatenate([sample, rotated]), len(self.centroids))
        assignments = nearest[:, 0]
        ranks = np.empty_like(nearest)
        np.put_along_axis(ranks, nearest, np.arange(len(self.centroids)), axis=1)

        def count_required_probes(left: np.ndarray, right: np.ndarray) -> int:
            rank = np.minimum(
                ranks[left, assignments[right]], ranks[right, assignments[left]]
            )
            return (
                int(np.quantile(rank, recall, method="higher")) + 1 if len(rank) else 1
            )

        rows = np.arange(len(sample))
        sample_pairs = np.nonzero(np.triu(sample @ sample.T >= min_cosine, 1))
        return max(
            count_required_probes(*sample_pairs),
            count_required_probes(rows, rows + len(sample)),
        )

    def encode(
        self, unit_vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 reconstruction error."""
        subspaces = self._residuals(unit_vectors, lists)
        codes = np.stack(
            [
                _nearest_centroids(subspace, codebook)[:, 0]
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def distances(
        self, codes: np.ndarray, list_no: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's codes (rows) to raw queries via lookup tables."""
        subspaces = self._residuals(queries, list_no)
        tables = self.codebooks @ (-2 * subspaces).transpose(0, 2, 1)
        tables += np.square(self.codebooks).sum(axis=2, keepdims=True)
        squared_distances = np.tile(
            np.square(subspaces).sum(axis=(0, 2)), (len(codes), 1)
        )
        for table, code in zip(tables, codes.T):
            squared_distances += table[code]
        return squared_distances

    def _residuals(
        self, unit_vectors: np.ndarray, lists: np.ndarray | int
    ) -> np.ndarray:
        residuals = unit_vectors.astype(np.float32) - self.centroids[lists]
        return _split_subspaces(residuals, self.codebooks.shape[2])


def _split_subspaces(vectors: np.ndarray, width: int) -> np.ndarray:
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width)))
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, width).transpose(1, 0, 2)
    )


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batch_size = max(_CELLS_PER_STEP // len(centroids), 1)
    nearest = []
    for start in range(0, len(points), batch_size):
        costs = half_sq_norms - points[start : start + batch_size] @ centroids.T
        top_k = (
            costs.argmin(axis=1)[:, None] if k == 1 else costs.argsort(axis=1)[:, :k]
        )
        nearest.append(top_k.astype(np.int32))
    return np.concatenate(nearest)


def _prune_close_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), bool)
    sq_norms = np.square(centroids).sum(axis=1)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            tail = slice(i + 1, None)
            keep_mask[tail] &= (
                sq_norms[tail] + sq_norms[i] - centroids[tail] @ (2 * centroid)
                > min_distance**2
            )
    return centroids[keep_mask]


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(KMEANS_STEPS):
        assignments = _nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T],
            axis=1,
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids
