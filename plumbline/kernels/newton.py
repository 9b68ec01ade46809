"""Newton's method for regularised logistic regression, using statistics summed across tasks.

The parameter vector holds the coefficients of the scaled features followed by the intercept.
"""

import numpy as np

from plumbline.kernels.moments import Moments

# Newton's method converges quadratically, so after a step this small the error is about its square.
STEP_TOLERANCE = 1e-5
MAX_STEPS = 1000


def design_matrix(
    features: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardise the features and append a column of ones for the intercept."""
    return np.column_stack([(features - means) / scales, np.ones(len(features))])


def log_loss_sums(
    design: np.ndarray,
    pos_weights: np.ndarray,
    neg_weights: np.ndarray,
    params: np.ndarray,
) -> np.ndarray:
    """Return the weighted log loss, gradient and Hessian at `params` as one flat vector."""
    margin = design @ params
    loss_if_positive = np.logaddexp(0, -margin)
    loss_if_negative = np.logaddexp(0, margin)
    p_pos = np.exp(-loss_if_positive)
    p_neg = np.exp(-loss_if_negative)
    loss = np.sum(pos_weights * loss_if_positive + neg_weights * loss_if_negative)
    gradient = design.T @ (neg_weights * p_pos - pos_weights * p_neg)
    hessian = (design.T * ((pos_weights + neg_weights) * p_pos * p_neg)) @ design
    return np.concatenate([[loss], gradient, hessian.ravel()])


class NewtonSolver:
    """Minimises `loss + coefs @ penalty @ coefs / 2`. Coefficients not marked `free` stay at 0."""

    def __init__(self, penalty: np.ndarray, free: np.ndarray | None = None):
        self.point = np.zeros(len(penalty) + 1)
        self.done = False
        self._penalty = np.pad(penalty, (0, 1))
        self._free = (
            np.ones(len(self.point), bool) if free is None else np.append(free, True)
        )
        self._best_point = self.point
        self._best_loss = np.inf
        self._steps = 0

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the `log_loss_sums` evaluated at `point`.

        If the loss increased, backtrack halfway to the best point instead.
        """
        self._steps += 1
        if self._steps > MAX_STEPS:
            raise ArithmeticError(f"The fit did not converge in {MAX_STEPS} steps")
        loss = self._loss(sums)
        if loss > self._best_loss * (1 + 1e-12):
            self.point = (self.point + self._best_point) / 2
            return
        self._best_point, self._best_loss = self.point, loss
        step = self._step(sums)
        self.point = self.point - step
        self.done = bool(np.abs(step).max() < STEP_TOLERANCE)

    def _loss(self, sums: np.ndarray) -> float:
        return sums[0] + self.point @ self._penalty @ self.point / 2

    def _step(self, sums: np.ndarray) -> np.ndarray:
        gradient, hessian = unpack_derivatives(sums, len(self.point))
        gradient = gradient + self._penalty @ self.point
        hessian = hessian + self._penalty
        free, step = self._free, np.zeros(len(self.point))
        step[free] = np.linalg.solve(hessian[np.ix_(free, free)], gradient[free])
        return step


def eliminate_effects(
    sums: np.ndarray,
    effects: np.ndarray,
    is_free: np.ndarray,
    num_params: int,
    c: float,
) -> np.ndarray:
    """Sum per-group `log_loss_sums`, eliminating the penalised effects by Schur complement."""
    gradients, hessians = unpack_derivatives(sums, num_params)
    coupling = hessians[:, -1]
    effect_gradients = gradients[:, -1] + effects / c
    weighted = coupling.T * is_free / (coupling[:, -1] + 1 / c)
    loss = sums[:, 0].sum() + effects @ effects / (2 * c)
    gradient = gradients.sum(axis=0) - weighted @ effect_gradients
    return np.concatenate(
        [[loss], gradient, (hessians.sum(axis=0) - weighted @ coupling).ravel()]
    )


def fit_balanced(
    features: np.ndarray, positives: np.ndarray, negatives: np.ndarray, c: float
) -> np.ndarray:
    """Fit a class-balanced model in memory on standardised features and return its parameters."""
    moments = Moments.of(features, positives, negatives)
    design = design_matrix(features, moments.means, moments.scales)
    weights = [
        counts * (moments.rows / (2 * counts.sum()))
        for counts in (positives, negatives)
    ]
    solver = NewtonSolver(np.eye(features.shape[1]) / c)
    while not solver.done:
        solver.advance(log_loss_sums(design, *weights, solver.point))
    return solver.point


def unpack_derivatives(sums: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract the gradient and Hessian from `log_loss_sums` output for `dim` parameters."""
    return sums[..., 1 : dim + 1], sums[..., dim + 1 :].reshape(
        *sums.shape[:-1], dim, dim
    )
