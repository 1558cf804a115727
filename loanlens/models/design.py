"""Tall-skinny QR (TSQR): reduce a design matrix with any number of rows to its triangular factor.

Each block is factored locally, then the factors are stacked and factored again. The result is
sufficient for least squares and avoids the precision loss of forming X'X.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Unit-norm columns are treated as collinear if their smallest singular value is below this.
_ZERO_VARIANCE_TOLERANCE = 1e-10
_MAX_SWEEPS = 20_000


def factor_block(columns: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the row count and triangular factor of a block, with an intercept column prepended."""
    weighted = np.vstack([np.ones(columns.shape[1]), columns]) * np.sqrt(counts)
    return counts.sum(), _triangular_factor(weighted.T)


def merge_factors(left: Sequence, right: Sequence) -> tuple[float, np.ndarray]:
    """Merge the (row count, triangular factor) pairs of two row blocks."""
    return left[0] + right[0], _triangular_factor(np.vstack([left[1], right[1]]))


@dataclass(frozen=True)
class Design:
    """The triangular factor ``r`` of the ``n``-row matrix [intercept, features..., label].

    Terms are indexed by column: 0 is the intercept and 1 is the first feature.
    """

    n: int
    r: np.ndarray

    @classmethod
    def of(cls, factored: Sequence | None, n_features: int) -> "Design":
        """Build from the merged :func:`factor_block` result, which is ``None`` for empty input."""
        if factored is None:
            return cls(0, np.zeros((n_features + 2, n_features + 2)))
        return cls(round(factored[0]), factored[1])

    @property
    def label_mean(self) -> float:
        """The mean of the label."""
        return float(self.r[0, -1] / self.r[0, 0])

    def independent(self, terms: Sequence[int]) -> list[int]:
        """Return the ``terms`` that are linearly independent of the preceding ones.

        The check covers the whole set selected so far, because many nearly collinear terms can
        make a fit ill-conditioned even when each one adds some information.
        """
        norms = np.linalg.norm(self.r, axis=0)
        selected: list[int] = []
        for term in terms:
            trial = [*selected, term]
            if (
                norms[term]
                and np.linalg.svdvals(self.r[:, trial] / norms[trial])[-1]
                > _ZERO_VARIANCE_TOLERANCE
            ):
                selected = trial
        return selected

    def factor(self, terms: Sequence[int]) -> np.ndarray:
        """Return the triangular factor of the given columns; -1 selects the label."""
        return _triangular_factor(self.r[:, list(terms)])


def minimize_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise ``b' hessian b / 2 - linear_term' b + sum(l1 * |b|)`` and return (b, converged).

    Coordinate descent with soft thresholding sets inactive coefficients to exactly 0.
    """
    if not l1.any():
        return (
            start
            + np.linalg.lstsq(hessian, linear_term - hessian @ start, rcond=1e-14)[0],
            True,
        )
    b = start.copy()
    for _ in range(_MAX_SWEEPS):
        previous = b.copy()
        for j in np.flatnonzero(np.diag(hessian) > 0):
            partial_residual = linear_term[j] - hessian[j] @ b + hessian[j, j] * b[j]
            b[j] = (
                partial_residual - np.clip(partial_residual, -l1[j], l1[j])
            ) / hessian[j, j]
        if np.abs(b - previous).max() <= 1e-14 * (1 + np.abs(b).max()):
            return b, True
    return b, False


def _triangular_factor(matrix: np.ndarray) -> np.ndarray:
    n_cols = matrix.shape[1]
    r = np.zeros((n_cols, n_cols))
    if matrix.size:
        r[: len(matrix)] = np.linalg.qr(matrix, mode="r")
    return r
