"""Loss profiles and fixed-step gradient descent for models with one coefficient."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from loanlens.functions.sqltext import all_not_null, quote
from loanlens.models.glm import logit_terms
from loanlens.operators.blocks import weighted_blocks


@dataclass(frozen=True)
class MeanLoss:
    """A mean loss over ``n`` rows. ``totals`` sums (loss, derivative) for each coefficient."""

    n: int
    totals: Callable[[Sequence[float]], Sequence[Sequence[float]]]

    def profile(self, betas: Sequence[float]) -> list[float]:
        """Return the mean loss at each coefficient, or an empty list if there are no rows."""
        return (
            [float(loss) / self.n for loss, _ in self.totals(betas)] if self.n else []
        )

    def descend(
        self, initial_beta: float, learning_rate: float, n_steps: int
    ) -> list[tuple[int, float, float]]:
        """Return the gradient descent history as (step, coefficient, mean loss); empty if no rows."""
        history, beta = [], initial_beta
        for step in range(n_steps if self.n else 0):
            ((loss, derivative),) = self.totals([beta])
            history.append((step, beta, float(loss) / self.n))
            beta -= learning_rate * float(derivative) / self.n
        return history


def squared_error(df: DataFrame, label: str, feature: str) -> MeanLoss:
    """Build the squared loss of ``label = beta * feature`` from one-pass sufficient statistics."""
    x = f"double({quote(feature)})"
    y = f"double({quote(label)})"
    n, xx, xy, yy = (
        df.filter(all_not_null(label, feature))
        .selectExpr("count(*)", f"sum({x} * {x})", f"sum({x} * {y})", f"sum({y} * {y})")
        .first()
    )
    return MeanLoss(
        n,
        lambda betas: [
            (yy - 2 * b * xy + b * b * xx, 2 * (b * xx - xy)) for b in betas
        ],
    )


@contextmanager
def cross_entropy(df: DataFrame, label: str, feature: str) -> Iterator[MeanLoss]:
    """Yield the log loss for log-odds ``beta * feature``, evaluated on a frequency table."""

    def compute_totals(
        block: np.ndarray, betas: Sequence[float]
    ) -> list[tuple[float, float]]:
        y, x, counts = block
        signed_x = (2 * y - 1) * x
        terms = (logit_terms(beta * signed_x) for beta in betas)
        return [
            (counts @ loss, -(counts @ (signed_x * slope))) for loss, slope, *_ in terms
        ]

    valid_df = df.filter(all_not_null(label, feature)).select(label, feature)
    with weighted_blocks(valid_df, tabulate=True) as blocks:
        n = round(blocks.reduce(lambda block: block[-1].sum()) or 0)
        yield MeanLoss(
            n, lambda betas: blocks.reduce(lambda block: compute_totals(block, betas))
        )
