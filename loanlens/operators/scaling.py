"""Scalers, outlier bounds and categorical encoders, fitted once and applied to any DataFrame."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.basis import dummies
from loanlens.functions.scalars import clamp
from loanlens.functions.sqltext import number, all_not_null, quote
from loanlens.operators.quantiles import collect_quantiles
from loanlens.runtime import collect_bounded
from loanlens.sources.stored import Stored

MAX_LEVELS = 10_000


@dataclass(frozen=True)
class Scaler(Stored):
    """Per-column mean, population standard deviation, min and max for feature scaling.

    The mean, min and max of an empty column are ``None``.
    """

    means: dict[str, float | None]
    deviations: dict[str, float | None]
    minima: dict[str, float | None]
    maxima: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit on each column's non-null values. Constant columns get a standard deviation of 1."""
        row = df.selectExpr(
            *(
                f"array(avg({c}), stddev_pop({c}), min({c}), max({c}))"
                for c in map(quote, columns)
            )
        ).first()
        scaler = cls({}, {}, {}, {})
        for name, (mean, stddev, min_value, max_value) in zip(columns, row):
            is_constant = min_value == max_value
            scaler.means[name] = min_value if is_constant else mean
            scaler.deviations[name] = 1.0 if is_constant or not stddev else stddev
            scaler.minima[name], scaler.maxima[name] = min_value, max_value
        return scaler

    def standardized(self, name: str) -> Column:
        """Return the column's z-score."""
        mean = number(self.means[name])
        scale = number(1 / self.deviations[name])
        return F.expr(f"({quote(name)} - {mean}) * {scale}")

    def in_deviations(self, name: str) -> Column:
        """Scale the column to unit variance without centring, for distance calculations.

        The scale factor is rounded to 40 bits so that its products with round values are exact.
        This keeps equally spaced values equally spaced and preserves distance ties.
        """
        mantissa, exponent = math.frexp(1 / self.deviations[name])
        factor = math.ldexp(round(mantissa * 2**40), exponent - 40)
        return F.expr(f"{quote(name)} * {number(factor)}")

    def min_max(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Min-max scale to ``low``..``high``. Values outside the fitted range are not clipped."""
        min_value = number(self.minima[name])
        max_value = number(self.maxima[name])
        scaled = f"try_divide({quote(name)} - {min_value}, {max_value} - {min_value})"
        return F.expr(f"{number(low)} + {number(high - low)} * {scaled}")

    @property
    def outputs(self) -> list[str]:
        """The names of the columns that :meth:`transform` adds."""
        return [f"z_{name}" for name in self.means]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a standardised ``z_<column>`` for each fitted column."""
        return df.withColumns(
            dict(zip(self.outputs, map(self.standardized, self.means)))
        )


@dataclass(frozen=True)
class OutlierBounds(Stored):
    """Lower and upper outlier thresholds for a column, based on exact quantiles."""

    column: str
    low: float | None
    high: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, lower: float = 0.01, upper: float = 0.99
    ) -> Self:
        """Fit the bounds on the column's non-null values."""
        return cls(column, *collect_quantiles(df, {column: (lower, upper)})[column])

    def winsorized(self) -> Column:
        """Return the column clipped to the bounds."""
        return clamp(self.column, self.low, self.high)

    def is_outlier(self) -> Column:
        """Return whether the value is strictly outside the bounds; false for null."""
        in_bounds = (
            f"{quote(self.column)} BETWEEN {number(self.low)} AND {number(self.high)}"
        )
        return F.expr(f"({in_bounds}) IS FALSE")


@dataclass(frozen=True)
class Levels(Stored):
    """The distinct non-null values of a categorical column, in ascending order."""

    column: str
    values: list

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        """Collect the distinct levels. Strings are compared exactly and sorted by code point."""
        distinct_df = df.filter(all_not_null(column)).select(column).distinct()
        rows = collect_bounded(distinct_df, f"levels of {column}", MAX_LEVELS)
        return cls(column, sorted(row[0] for row in rows))

    def index(self) -> Column:
        """Return the zero-based level index, or null for a null or unseen value."""
        if not self.values:
            return F.lit(None).cast("int")
        position = F.array_position(F.lit(self.values), F.col(self.column))
        return (F.nullif(position, F.lit(0)) - 1).cast("int")

    def with_dummies(
        self, df: DataFrame, output_col: str, drop_first: bool = True
    ) -> DataFrame:
        """Add a one-hot encoded array column, dropping the first level by default."""
        encoded = dummies(output_col, len(self.values), drop_first)
        return df.withColumn(output_col, self.index()).withColumn(output_col, encoded)
