"""Clamping, link functions and information measures. Null inputs always return null."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

PROBABILITY_FLOOR = 1e-15
LOSS_BOUNDS = (0.0001, 0.9999)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def clamp(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    floored = value if low is None else F.when(value < low, low).otherwise(value)
    return floored if high is None else F.when(value > high, high).otherwise(floored)


def bound_loss(loss: ColumnOrName) -> Column:
    """Replace losses <= 0 or >= 1 with the nearer of ``LOSS_BOUNDS``, leaving others unchanged."""
    loss = as_column(loss)
    low, high = LOSS_BOUNDS
    return F.when(loss <= 0, low).when(loss >= 1, high).otherwise(loss)


def logistic(score: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(score)))


def log_odds(probability: ColumnOrName) -> Column:
    """Convert a probability to log-odds. Return null unless it is strictly between 0 and 1."""
    probability = as_column(probability)
    return F.log(F.try_divide(probability, 1 - probability))


def row_log_loss(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the per-row negative log-likelihood of a 0/1 label. Its mean is the log loss."""
    prediction = as_column(prediction)
    label = as_column(label)
    likelihood = F.when(label == 1, prediction).when(label == 0, 1 - prediction)
    return 0 - F.log(clamp(likelihood, low=PROBABILITY_FLOOR))


def entropy(probability: ColumnOrName) -> Column:
    """Return the binary entropy in nats, which is 0 for a probability of 0 or 1."""
    p = as_column(probability)
    return F.when(p.isin(0, 1), 0.0).otherwise(-p * F.log(p) - (1 - p) * F.log1p(-p))


def minkowski(
    left: Sequence[ColumnOrName], right: Sequence[ColumnOrName], q: float
) -> Column:
    """Return the Minkowski distance: Manhattan for ``q`` = 1 and Euclidean for ``q`` = 2."""
    abs_diffs = [
        F.abs(as_column(a) - as_column(b)) for a, b in zip(left, right, strict=True)
    ]
    return F.pow(reduce(add, (F.pow(diff, float(q)) for diff in abs_diffs)), 1 / q)
