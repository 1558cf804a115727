"""Reproducible exact-size sampling, independent of input partitioning and row order."""

import math
import random
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.sqltext import quote
from loanlens.operators.joins import join_group_stats, join_lookup
from loanlens.operators.ordering import with_row_number
from loanlens.runtime import create_local_df

MAX_BUCKETS = 2**20


def sample_exact_size(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Rows are logically ordered by hash bucket and column values, and ``size`` positions are drawn
    from that order. Bucket counts map each position to a bucket, so only the sampled buckets are
    shuffled. Duplicate rows occupy distinct, consecutive positions.
    """
    total = df.count()
    if total <= size:
        return df
    num_buckets = min(16 * math.isqrt(total), MAX_BUCKETS)
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(num_buckets))
    )
    counts = bucketed_df.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    bucket_ids, bucket_sizes = (column.to_numpy() for column in counts.columns)
    starts = np.cumsum(bucket_sizes) - bucket_sizes

    positions = np.array(random.Random(seed).sample(range(total), size), dtype=np.int64)
    bucket_idx = np.searchsorted(starts, positions, side="right") - 1
    offsets_by_bucket: dict[int, list[int]] = {}
    for bucket, offset in zip(
        bucket_ids[bucket_idx].tolist(), (positions - starts[bucket_idx]).tolist()
    ):
        offsets_by_bucket.setdefault(bucket, []).append(offset)
    offsets_df = create_local_df(
        df.sparkSession,
        offsets_by_bucket.items(),
        "_bucket bigint, _places array<bigint>",
    )

    bucket_window = Window.partitionBy("_bucket").orderBy(*df.columns)
    return (
        join_lookup(bucketed_df, offsets_df, ["_bucket"])
        .groupBy("_bucket", "_places", *df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_end", F.sum("_copies").over(bucket_window))
        .withColumn("_place", F.explode("_places"))
        .filter("_place >= _end - _copies AND _place < _end")
        .select(*df.columns)
    )


def flag_random_fraction(
    df: DataFrame, condition: Column, fraction: Fraction, seed: int, output_col: str
) -> DataFrame:
    """Flag exactly ``floor(fraction * m)`` of the m rows that match ``condition``.

    Matching rows are ordered by a seeded hash and flagged at evenly spaced positions.
    """
    eligible = F.coalesce(condition, F.lit(False))
    random_order = [F.xxhash64(F.lit(seed), *df.columns), *df.columns]
    numbered_df = with_row_number(df.filter(eligible), random_order, output_col)
    row_num, (numerator, denominator) = quote(output_col), fraction.as_integer_ratio()
    is_sampled = F.expr(
        f"({row_num} + 1) * {numerator} DIV {denominator} > {row_num} * {numerator} DIV {denominator}"
    )
    ineligible_df = df.filter(~eligible).withColumn(output_col, F.lit(False))
    return numbered_df.withColumn(output_col, is_sampled).unionByName(ineligible_df)


def with_ordered_folds(
    df: DataFrame, label: str, order_by: Sequence[str], folds: int
) -> DataFrame:
    """Add a stratified ``fold`` column, splitting each class evenly in ``order_by`` order."""
    numbered_df = with_row_number(df, [label, *order_by], "_place")
    class_stats_df = numbered_df.groupBy(label).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    return join_group_stats(numbered_df, class_stats_df, [label]).selectExpr(
        *map(quote, df.columns), f"int({folds} * (_place - _first) DIV _size) AS fold"
    )
