"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sqltext import integers, quote
from loanlens.runtime import materialize, get_parallelism

BUCKETS_PER_TASK = 32
MAX_BUCKETS = 2**17

# A bucket is skewed if its row count exceeds this multiple of the average.
SKEW_FACTOR = 8


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and a salted join otherwise."""
    lookup_df = materialize(lookup_df)
    if lookup_df.isLocal():
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, spreading hot keys of ``df`` across tasks.

    One scan of the join keys finds the hash buckets that are too large for a single task. Their
    rows are salted by input partition ID, and only those buckets of ``lookup_df`` are replicated
    per salt. Adaptive query execution alone can miss this skew, because it measures compressed
    size and duplicate rows compress to almost nothing.
    """
    n_tasks = get_parallelism(df.sparkSession)
    dtypes = dict(df.dtypes)
    join_keys = ", ".join(f"CAST({quote(key)} AS {dtypes[key]})" for key in on)
    n_buckets = min(BUCKETS_PER_TASK * n_tasks, MAX_BUCKETS)
    bucket = f"int(pmod(xxhash64({join_keys}), {n_buckets}))"
    sizes = dict(df.groupBy(F.expr(bucket)).count().collect())
    skew_threshold = SKEW_FACTOR * sum(sizes.values()) / n_buckets
    if max(sizes.values(), default=0) <= skew_threshold:
        return df.join(lookup_df, list(on), how)
    n_salts = f"{integers(math.ceil(sizes.get(b, 1) / skew_threshold) for b in range(n_buckets))}[{bucket}]"
    salted_df = df.withColumn("_salt", F.expr(f"spark_partition_id() % {n_salts}"))
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each row's group statistics from ``stats_df``, or global statistics if ``by`` is empty."""
    if by:
        return join_lookup(df, stats_df, by, "left")
    stats_row = stats_df.first()
    return df.withColumns(
        {
            field.name: F.lit(stats_row[field.name] if stats_row else None).cast(
                field.dataType
            )
            for field in stats_df.schema.toNullable()
        }
    )
