"""Discrimination, calibration and error metrics for model predictions.

Every operator takes a DataFrame with ``fit`` and ``outcome`` columns, as returned by
:func:`select_valid_scores`, and computes metrics separately for each group of the ``by`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sqltext import all_not_null


def select_valid_scores(
    df: DataFrame, by: Sequence[str] = (), fit: str = "fit", outcome: str = "outcome"
) -> DataFrame:
    """Drop rows missing a prediction, outcome or group key, and add ``fit`` and ``outcome`` columns."""
    return df.filter(all_not_null(fit, outcome, *by)).withColumns(
        {"fit": F.col(fit).cast("double"), "outcome": F.col(outcome)}
    )
