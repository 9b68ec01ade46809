"""Weighted means and standard deviations, numerically stable for large means with low variance."""

from typing import NamedTuple

import numpy as np


class Moments(NamedTuple):
    """Class counts, plus the mean and sum of squared deviations of each feature."""

    positives: int
    negatives: int
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> "Moments":
        """Compute count-weighted moments. Constant features get an exact mean and zero variance."""
        counts = positives + negatives
        shifted = values - values[0]
        offsets = np.average(shifted, axis=0, weights=counts)
        sum_squares = counts @ (shifted - offsets) ** 2
        return cls(
            int(positives.sum()), int(negatives.sum()), values[0] + offsets, sum_squares
        )

    @property
    def rows(self) -> int:
        """Total row count."""
        return self.positives + self.negatives

    @property
    def scales(self) -> np.ndarray:
        """Population standard deviations, with 0 replaced by 1."""
        return np.where(
            self.squares > 0, np.sqrt(self.squares / max(self.rows, 1)), 1.0
        )

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        delta = other.means - self.means
        other_weight = other.rows / (self.rows + other.rows)
        return Moments(
            self.positives + other.positives,
            self.negatives + other.negatives,
            self.means + delta * other_weight,
            self.squares + other.squares + delta**2 * self.rows * other_weight,
        )
