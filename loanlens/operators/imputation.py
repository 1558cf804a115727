"""Missing value imputation for numeric columns."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.basis import linear_combination
from loanlens.functions.sqltext import number, all_not_null, quote
from loanlens.operators.quantiles import collect_quantiles
from loanlens.runtime import run_concurrently
from loanlens.sources.stored import Stored


@dataclass(frozen=True)
class Imputer(Stored):
    """Imputes ``column`` with a constant, its median, or a linear regression on ``predictor``."""

    column: str
    predictor: str
    constant: float
    median: float | None
    intercept: float | None
    slope: float | None

    @classmethod
    def fit(cls, df: DataFrame, column: str, predictor: str, constant: float) -> Self:
        """Compute the exact median and least-squares coefficients, or ``None`` if undetermined."""
        y, x = quote(column), quote(predictor)
        ols_df = df.filter(all_not_null(column, predictor)).selectExpr(
            f"IF(min({x}) < max({x}), regr_intercept({y}, {x}), NULL)",
            f"IF(min({x}) < max({x}), regr_slope({y}, {x}), NULL)",
        )
        (median,), (intercept, slope) = run_concurrently(
            df.sparkSession,
            lambda: collect_quantiles(df, {column: [0.5]})[column],
            ols_df.first,
        )
        return cls(column, predictor, constant, median, intercept, slope)

    def filled(self) -> dict[str, Column]:
        """Return the imputed column for each method: ``constant``, ``median`` and ``regression``."""
        fill_values = {
            "constant": F.expr(number(self.constant)),
            "median": F.expr(number(self.median)),
            "regression": linear_combination(
                self.intercept, [self.slope], [self.predictor]
            ),
        }
        value = F.col(self.column).cast("double")
        return {
            method: F.coalesce(value, fill_value)
            for method, fill_value in fill_values.items()
        }
