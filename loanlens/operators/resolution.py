"""Resolution bias correction for loss given default (LGD).

Longer workouts end in larger losses, so resolved defaults alone understate the LGD of recent
periods. An unresolved default is imputed with the mean LGD of resolved workouts that lasted at
least as long as its minimum possible workout length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.sqltext import all_not_null, quote
from loanlens.operators.history import LATEST_PERIOD
from loanlens.operators.joins import join_lookup

MAX_WORKOUT = 20


def realised_losses(panel: DataFrame) -> DataFrame:
    """Return resolved defaults with a non-null LGD."""
    return panel.filter("default_time = 1").filter(all_not_null("res_time", "lgd_time"))


def workout_curve(
    defaults_df: DataFrame,
    loss_col: str = "lgd_time",
    resolution_col: str = "res_time",
    time_col: str = "obs_time",
    max_length: int = MAX_WORKOUT,
) -> DataFrame:
    """Aggregate realised losses per workout length and over workouts of at least that length."""
    resolved_df = defaults_df.filter(all_not_null(time_col, resolution_col)).withColumn(
        "workout_length",
        F.expr(f"least({quote(resolution_col)} - {quote(time_col)}, {max_length})"),
    )
    return _tail_totals(resolved_df, loss_col)


def impute_unresolved_losses(
    defaults_df: DataFrame,
    loss_col: str = "lgd_time",
    resolution_col: str = "res_time",
    time_col: str = "obs_time",
    latest_period: int = LATEST_PERIOD,
    max_length: int = MAX_WORKOUT,
) -> DataFrame:
    """Impute ``loss_col`` for unresolved defaults and flag them as ``imputed``.

    An unresolved workout ends in the period after ``latest_period`` at the earliest. Its loss is
    null if no resolved workout lasted that long. Defaults with a null ``time_col`` are dropped.
    """
    end_period = f"coalesce({quote(resolution_col)}, {latest_period + 1})"
    workouts_df = defaults_df.filter(all_not_null(time_col)).withColumns(
        {
            "workout_length": F.expr(
                f"least({end_period} - {quote(time_col)}, {max_length})"
            ),
            "imputed": F.col(resolution_col).isNull(),
            loss_col: F.when(F.col(resolution_col).isNotNull(), F.col(loss_col)),
        }
    )
    # Unresolved workouts add their lengths to the curve but no losses, so an equi-join matches them.
    tail_means_df = _tail_totals(workouts_df, loss_col).select(
        "workout_length", "tail_mean"
    )
    return (
        join_lookup(workouts_df, tail_means_df, ["workout_length"], "left")
        .withColumn(loss_col, F.expr(f"IF(imputed, tail_mean, {quote(loss_col)})"))
        .select(*defaults_df.columns, "imputed")
    )


def _tail_totals(df: DataFrame, loss_col: str) -> DataFrame:
    """Aggregate losses by workout length, with cumulative totals from longest to shortest.

    The unpartitioned window only processes one row per workout length.
    """
    tail_window = Window.orderBy(F.desc("workout_length"))
    return (
        df.groupBy("workout_length")
        .agg(
            F.count(loss_col).alias("n"),
            F.coalesce(F.sum(loss_col), F.lit(0.0)).alias("lgd_sum"),
        )
        .withColumns(
            {
                "tail_n": F.sum("n").over(tail_window),
                "tail_sum": F.sum("lgd_sum").over(tail_window),
            }
        )
        .withColumn("tail_mean", F.try_divide("tail_sum", "tail_n"))
    )
