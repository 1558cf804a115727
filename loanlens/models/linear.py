"""OLS, lasso and ridge regression. Any number of fits can share a single pass over the data."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.basis import linear_combination
from loanlens.functions.distributions import t_two_sided_p_value, zero_if_negligible
from loanlens.functions.sqltext import number, all_not_null
from loanlens.models.design import (
    Design,
    factor_block,
    merge_factors,
    minimize_quadratic,
)
from loanlens.operators.blocks import single_pass_blocks
from loanlens.runtime import create_local_df
from loanlens.sources.stored import Stored

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel(Stored):
    """A fitted linear model. Estimates list the intercept first and are ``None`` if undetermined.

    ``converged`` is false if lasso coordinate descent reached its iteration limit.
    """

    features: list[str]
    n: int
    coefficients: list[float | None]
    std_errors: list[float | None]
    objective: float | None = None
    r2: float | None = None
    converged: bool = True

    @property
    def terms(self) -> list[str]:
        """The names of the coefficients."""
        return ["intercept", *self.features]

    def prediction(self) -> Column:
        """Return the predicted value, or null if a feature is null or the model has no estimates."""
        return linear_combination(
            self.coefficients[0], self.coefficients[1:], self.features
        )

    def summary(self, spark: SparkSession, confidence: float = 0.95) -> DataFrame:
        """Return one row per term with its t-test and confidence interval."""
        dof = self.n - sum(std_error is not None for std_error in self.std_errors)
        critical_value = number(t_critical(confidence, dof) if dof > 0 else None)
        rows = [
            (*estimate, self.n, dof, self.r2)
            for estimate in zip(self.terms, self.coefficients, self.std_errors)
        ]
        schema = (
            "term string, coef double, std_err double, n bigint, dof bigint, r2 double"
        )
        return (
            create_local_df(spark, rows, schema)
            .withColumn("t_stat", F.try_divide("coef", "std_err"))
            .withColumn(
                "p_value", zero_if_negligible(t_two_sided_p_value("t_stat", "dof"))
            )
            .selectExpr(
                *("term", "n", "coef", "std_err", "t_stat", "p_value"),
                f"coef - {critical_value} * std_err AS ci_low",
                f"coef + {critical_value} * std_err AS ci_high",
                "r2",
            )
        )


class LeastSquares:
    """Fits linear models from a single scan of the rows with a non-null label and features."""

    def __init__(self, df: DataFrame, label: str, features: Sequence[str]):
        self.features = list(features)
        complete_df = df.filter(all_not_null(label, *features)).select(*features, label)
        factorization = single_pass_blocks(complete_df).reduce(
            lambda block: factor_block(block, np.ones(block.shape[1])), merge_factors
        )
        self.design = Design.of(factorization, len(features))

    def ordinary(
        self, n_features: int | None = None, intercept: bool = True
    ) -> LinearModel:
        """Fit ordinary least squares on the first ``n_features`` features (all by default).

        A term that is collinear with earlier terms gets no estimate and does not affect predictions.
        """
        features = self.features[:n_features]
        n = self.design.n
        coefficients: list[float | None] = [None] * (len(features) + 1)
        std_errors = list(coefficients)
        independent_terms = self.design.independent(
            range(0 if intercept else 1, len(features) + 1)
        )
        if not independent_terms:
            return LinearModel(features, n, coefficients, std_errors)

        r = self.design.factor([*independent_terms, -1])
        r_inv = np.linalg.inv(r[:-1, :-1])
        rss = float(r[-1, -1] ** 2)
        estimates = np.linalg.solve(r[:-1, :-1], r[:-1, -1])
        coefficients[0] = 0.0
        for term, estimate, row in zip(independent_terms, estimates.tolist(), r_inv):
            coefficients[term] = estimate
            if n > len(independent_terms):
                std_errors[term] = math.sqrt(
                    rss / (n - len(independent_terms)) * (row @ row)
                )
        tss = float(np.sum(r[int(intercept) :, -1] ** 2))
        has_variance = tss > 1e-24 * np.sum(r[:, -1] ** 2)
        r2 = 1 - rss / tss if has_variance else None
        return LinearModel(features, n, coefficients, std_errors, rss, r2)

    def penalized(self, l1: float = 0.0, l2: float = 0.0) -> LinearModel:
        """Minimise the sum of squared errors + l1 * sum(|slopes|) + l2 * sum(slopes ** 2)."""
        r, n_features = self.design.r, len(self.features)
        null_estimates = [None] * (n_features + 1)
        if not self.design.n:
            return LinearModel(self.features, 0, null_estimates, null_estimates)
        # Dropping the intercept row and column leaves the R factor of the centred data.
        x, y = r[1:, 1:-1], r[1:, -1]
        hessian = 2 * (x.T @ x + l2 * np.eye(n_features))
        l1_weights = np.full(n_features, l1)
        initial_slopes = np.zeros(n_features)
        slopes, converged = minimize_quadratic(
            hessian, 2 * x.T @ y, l1_weights, initial_slopes
        )
        if not converged:
            logger.warning("the lasso with weight %s did not converge", l1)
        intercept = float((r[0, -1] - r[0, 1:-1] @ slopes) / r[0, 0])
        loss = (
            np.sum((y - x @ slopes) ** 2)
            + l1 * np.abs(slopes).sum()
            + l2 * slopes @ slopes
        )
        coefficients = [intercept, *slopes.tolist()]
        return LinearModel(
            self.features,
            self.design.n,
            coefficients,
            null_estimates,
            float(loss),
            None,
            converged,
        )


def t_critical(confidence: float, dof: float) -> float:
    """Return the critical value t for which P(|T| <= t) equals ``confidence``.

    With t = sqrt(dof) * tan(a), the angle a has a density proportional to cos(a) ** (dof - 1),
    which Gauss-Legendre quadrature integrates to full precision.
    """
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_density(limit: float) -> float:
        angles = limit * (nodes + 1) / 2
        return limit * weights @ np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))

    low = 0.0
    high = min(math.pi / 2, 10 / math.sqrt(dof))
    target_mass = confidence * integrate_density(high)
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if integrate_density(mid) < target_mass else (low, mid)
    return math.sqrt(dof) * math.tan(high)
