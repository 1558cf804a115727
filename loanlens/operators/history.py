"""Time-based operators: train/test splits, lags and deduplication to the latest record."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.joins import SKEW_FACTOR
from loanlens.runtime import estimate_num_tasks
from loanlens.sources.stored import Stored

# The standard study design: train on the pre-crisis periods and test on the crisis.
LAST_TRAIN_PERIOD = 26
LAST_CRISIS_PERIOD = 40
LATEST_PERIOD = 60

SORTED_VALUES_PER_TASK = 2**23
KEY_BUCKETS = 4096
MIN_HOT_ROWS = 2048


@dataclass(frozen=True)
class TimeSplit(Stored):
    """Assigns rows with ``column <= threshold`` to the training set and the rest to the test set."""

    column: str = "obs_time"
    threshold: float = LAST_TRAIN_PERIOD

    def is_train(self) -> Column:
        """Return the predicate that selects training rows."""
        return F.col(self.column) <= self.threshold

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column with the value ``train`` or ``test``."""
        return df.withColumn(
            "split", F.when(self.is_train(), "train").otherwise("test")
        )


def select_backtest_window(
    panel: DataFrame,
    last_train_period: int = LAST_TRAIN_PERIOD,
    last_test_period: int = LAST_CRISIS_PERIOD,
) -> DataFrame:
    """Return the rows up to and including ``last_test_period``, with a ``split`` column."""
    backtest_df = panel.filter(F.col("obs_time") <= last_test_period)
    return TimeSplit(threshold=last_train_period).label(backtest_df)


def lag_periods(periods_df: DataFrame, time: str, columns: Sequence[str]) -> DataFrame:
    """Return each period with ``lag_time`` and ``<column>_1`` from the previous available period.

    The input has one row per period, so the unpartitioned window is safe. The earliest
    period has no predecessor and is dropped.
    """
    window = Window.orderBy(time)
    return periods_df.select(
        time,
        F.lag(time).over(window).alias("lag_time"),
        *(F.lag(name).over(window).alias(f"{name}_1") for name in columns),
    ).filter("lag_time IS NOT NULL")


def get_latest_records(
    df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version``. Nulls rank lowest.

    Comparing whole rows requires a sort, so the keys are scanned first to pick a partition count
    that keeps each sort small. Hot keys are pre-aggregated before the shuffle to avoid skew.
    Rows with the same ``partition_by`` values, a subset of the key, end up in the same partition.
    """
    value_cols = [
        *version,
        *(name for name in df.columns if name not in (*key, *version)),
    ]
    partition_by = partition_by or key

    def deduplicate(input_df: DataFrame) -> DataFrame:
        latest_df = input_df.groupBy(*key).agg(
            F.max(F.struct(*value_cols)).alias("_latest")
        )
        return latest_df.select(*key, "_latest.*").select(*input_df.columns)

    bucket = F.pmod(F.xxhash64(*partition_by), F.lit(KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    skew_threshold = max(SKEW_FACTOR * n_rows / KEY_BUCKETS, MIN_HOT_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if hot_buckets:
        df = df.filter(~bucket.isin(hot_buckets)).union(
            deduplicate(df.filter(bucket.isin(hot_buckets)))
        )
    return deduplicate(df.repartition(estimate_sort_tasks(df, n_rows), *partition_by))


def estimate_sort_tasks(df: DataFrame, n_rows: int) -> int:
    """Estimate the tasks needed to sort ``n_rows`` rows as wide as ``df`` in bounded memory."""
    return estimate_num_tasks(
        df.sparkSession, n_rows * len(df.columns), SORTED_VALUES_PER_TASK
    )
