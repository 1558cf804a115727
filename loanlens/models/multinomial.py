"""Multinomial logistic regression for competing outcomes, such as default and payoff."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.basis import linear_combination
from loanlens.functions.sqltext import all_not_null, quote
from loanlens.models.design import Design, factor_block, merge_factors
from loanlens.models.glm import MAX_HALVINGS, MAX_STEPS
from loanlens.operators.blocks import RowBlocks, weighted_blocks
from loanlens.sources.stored import Stored

logger = logging.getLogger(__name__)

_CONVERGENCE_TOLERANCE = 1e-18


@dataclass(frozen=True)
class MultinomialModel(Stored):
    """A fitted multinomial logit: log-odds intercept and slopes for each class k >= 1 vs. class 0.

    ``converged`` is false if there is no finite optimum, for example when a class never occurs.
    """

    features: list[str]
    n: int
    coefficients: list[list[float]]
    converged: bool

    def probability(self, outcome: int) -> Column:
        """Return the predicted probability of class ``outcome``, or null if a feature is null."""
        coefs = np.array([[0.0] * (len(self.features) + 1), *self.coefficients])
        diffs = (coefs - coefs[outcome]).tolist()
        return 1 / sum(
            F.exp(linear_combination(row[0], row[1:], self.features)) for row in diffs
        )


def fit_multinomial(
    df: DataFrame, label: str, n_classes: int, features: Sequence[str]
) -> MultinomialModel:
    """Fit by maximum likelihood on complete rows with ``label`` from 0 to ``n_classes - 1``."""
    valid_df = df.filter(all_not_null(*features)).filter(
        f"{quote(label)} BETWEEN 0 AND {n_classes - 1}"
    )
    n_terms = len(features) + 1
    with weighted_blocks(valid_df.select(*features, label)) as blocks:
        factorization = blocks.reduce(
            lambda block: factor_block(block[:-1], block[-1]), merge_factors
        )
        design = Design.of(factorization, len(features))
        if not design.n:
            return MultinomialModel(
                list(features), 0, [[0.0] * n_terms] * (n_classes - 1), False
            )
        independent = design.independent(range(n_terms))
        basis = (
            np.sqrt(design.n)
            * np.linalg.inv(design.factor(independent)).T
            @ np.eye(n_terms)[independent]
        )
        coefs, converged = _solve_newton(
            blocks, basis, np.zeros((n_classes - 1, len(independent))), design.n
        )
    if not converged:
        logger.warning("no finite optimum for the multinomial logit of %s", label)
    return MultinomialModel(
        list(features), design.n, (coefs @ basis).tolist(), converged
    )


def _solve_newton(
    blocks: RowBlocks, basis: np.ndarray, point: np.ndarray, n: int
) -> tuple[np.ndarray, bool]:
    """Run Newton's method in an orthonormal basis, halving any step that increases the loss."""
    loss, gradient, hessian = blocks.reduce(partial(_compute_derivatives, basis, point))
    for _ in range(MAX_STEPS):
        step = np.linalg.lstsq(hessian, -gradient, rcond=1e-13)[0]
        if -gradient @ step <= _CONVERGENCE_TOLERANCE * n:
            break
        for halvings in range(MAX_HALVINGS):
            candidate = point + step.reshape(point.shape) / 2**halvings
            derivatives = blocks.reduce(partial(_compute_derivatives, basis, candidate))
            if derivatives[0] <= loss * (1 + 1e-12):
                point, (loss, gradient, hessian) = candidate, derivatives
                break
        else:
            break
    is_positive_definite = np.linalg.eigvalsh(hessian)[0] > 1e-12 * n
    return point + step.reshape(point.shape), bool(
        is_positive_definite and np.abs(step).max() < 1e-5
    )


def _compute_derivatives(
    basis: np.ndarray, point: np.ndarray, block: np.ndarray
) -> tuple:
    """Compute one block's contribution to the negative log-likelihood, gradient and Hessian."""
    x = basis[:, :1] + basis[:, 1:] @ block[:-2]
    label = block[-2]
    weights = block[-1]
    logits = np.vstack([np.zeros(len(label)), point @ x])
    log_p = logits - np.logaddexp.reduce(logits, axis=0)
    one_hot = label == np.arange(len(logits))[:, None]
    p = np.exp(log_p[1:])
    gradient = (p - one_hot[1:]) * weights @ x.T
    hessian_weights = weights * p[:, None] * (np.eye(len(p))[:, :, None] - p)
    hessian = np.block([[x * w @ x.T for w in row] for row in hessian_weights])
    return -(one_hot * log_p * weights).sum(), gradient.ravel(), hessian
