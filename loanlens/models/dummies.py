"""Dummy variables that are never materialised per row.

Rows with the same category levels form a cell and share the same dummies. Fitting needs only
per-cell aggregates for the dummies, so the cost per row is independent of the number of levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from loanlens.models.design import factor_block, merge_factors


@dataclass(frozen=True)
class DummyCells:
    """The ``cell`` index of each row in a block, and a ``dummies`` matrix with one column per cell."""

    cell: np.ndarray
    dummies: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, n_levels: Sequence[int]) -> Self:
        """Build from each categorical column's 1-based level codes, where 0 means no dummy."""
        codes, cell = codes.astype(int), 0
        for code, size in zip(codes, n_levels):
            cell, distinct = pd.factorize(cell * (size + 1) + code)
        sample_rows = np.zeros(len(distinct), int)
        sample_rows[cell] = np.arange(len(cell))
        indicators = [
            code[sample_rows] == np.arange(size)[:, None] + 1
            for code, size in zip(codes, n_levels)
        ]
        return cls(cell, np.vstack(indicators).astype(float))

    def factor(
        self, columns: np.ndarray, counts: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute :func:`factor_block` with the dummies inserted between the features and label.

        Rows are decomposed into two orthogonal parts: cell means and within-cell deviations.
        """
        cell_counts = self._per_cell(counts)
        means = (
            np.array([self._per_cell(column * counts) for column in columns])
            / cell_counts
        )
        between = factor_block(
            np.vstack([means[:-1], self.dummies, means[-1]]), cell_counts
        )
        deviations = (columns - means.take(self.cell, axis=1)) * np.sqrt(counts)
        r = np.linalg.qr(deviations.T, mode="r")
        within = np.zeros((len(r), len(between[1])))
        within[:, [*range(1, len(columns)), -1]] = r
        return merge_factors(between, (0, within))

    def scores(self, x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return each row's linear predictor. Coefficients for ``x`` precede those for the dummies."""
        return (
            coefficients[: len(x)] @ x
            + (coefficients[len(x) :] @ self.dummies)[self.cell]
        )

    def sums(self, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each term in ``x``, followed by each dummy."""
        return np.concatenate([x @ weights, self.dummies @ self._per_cell(weights)])

    def products(self, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix of the terms in ``x`` and the dummies."""
        weighted = x * weights
        cross_products = np.array(list(map(self._per_cell, weighted))) @ self.dummies.T
        dummy_gram = (self.dummies * self._per_cell(weights)) @ self.dummies.T
        return np.block(
            [[weighted @ x.T, cross_products], [cross_products.T, dummy_gram]]
        )

    def _per_cell(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.cell, values, self.dummies.shape[1])
