"""Row numbers, running totals and range expansion without a window over a whole group."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.sqltext import integers, double_array_literal, quote
from loanlens.operators.joins import join_lookup
from loanlens.runtime import checkpoint, get_parallelism, stashed, estimate_num_tasks

RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 32
RANGE_CHUNK = 16_384
RANKED_ROWS_PER_TASK = 2**19

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort by ``order`` and add consecutive row numbers starting at 0.

    The rows are range-partitioned, sorted and checkpointed, so their positions cannot change
    between counting and numbering. The source partition ID acts as a tiebreaker, which
    spreads even a very large group of duplicates across many tasks.
    """
    sorted_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_parallelism(df.sparkSession), *order, "_origin")
        .sortWithinPartitions(*order)
        .withColumn(name, F.monotonically_increasing_id())
        .drop("_origin")
    )
    partition_id = f"int(shiftright({quote(name)}, {_ROW_OFFSET_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = f"{integers(offsets)}[{partition_id}]"
    return sorted_df.withColumn(
        name, F.expr(f"{offset} + {quote(name)} % {2**_ROW_OFFSET_BITS}L")
    )


def compute_range_splits(df: DataFrame, column: str) -> list[float]:
    """Return split points that divide a column into a few similarly sized ranges per task.

    They are estimated from a fixed-size sample, as in Spark's range partitioner. They only affect
    load balancing: results computed per range cover all rows and are exact for any splits.
    """
    return _sample_splits(df, column, df.count(), get_parallelism(df.sparkSession))


def _sample_splits(
    df: DataFrame, column: str, n_rows: int, n_tasks: int
) -> list[float]:
    fraction = min(SAMPLES_PER_RANGE * RANGES_PER_TASK * n_tasks / max(n_rows, 1), 1.0)
    sample = (
        df.select(F.col(column).cast("double")).sample(fraction, seed=0).toArrow()[0]
    )
    splits = np.sort(sample.drop_null())[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    return np.unique([-np.inf, 0.0, np.inf, *splits[np.isfinite(splits)]]).tolist()


def with_range_id(
    df: DataFrame, column: str, splits: Sequence[float], name: str
) -> DataFrame:
    """Bucketize ``column`` by ``splits`` and add the range index as ``name``."""
    bucketizer = Bucketizer(
        splits=list(splits), inputCol=column, outputCol=name, handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn(name, F.col(name).cast("int"))


def with_running_totals(
    df: DataFrame,
    order: str,
    splits: Sequence[float],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add cumulative sums along ``order``, which must be unique within each group.

    Each range between ``splits`` is summed in its own window partition, then offset by the total
    of the preceding ranges.
    """
    direction = F.desc if descending else F.asc
    bucketed_df = with_range_id(df, order, splits, "_range")
    offsets_df = _compute_range_offsets(bucketed_df, totals, by, direction("_range"))
    window = (
        Window.partitionBy(*by, "_range")
        .orderBy(direction(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_lookup(bucketed_df, offsets_df, [*by, "_range"]).select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(value).over(window)).alias(name)
            for name, value in totals.items()
        ),
    )


def _compute_range_offsets(
    bucketed_df: DataFrame,
    totals: Mapping[str, Column | str],
    by: Sequence[str],
    order: Column,
) -> DataFrame:
    """For each group and range, return the totals of all preceding ranges as ``_before_<name>``."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bucketed_df.groupBy(*by, "_range").agg(
        *(
            F.coalesce(F.sum(F.sum(value)).over(window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name, value in totals.items()
        )
    )


@dataclass(frozen=True)
class ValueRanges:
    """Materialized rows with ``order`` bucketed into ``_range``; see :func:`value_ranges`."""

    rows: DataFrame
    order: str
    by: Sequence[str]
    amounts: Sequence[str]
    splits: Sequence[float]
    tasks: int

    def tally(self, running: Mapping[str, str]) -> DataFrame:
        """Sum the amounts by group and value, using one shuffle into partitions of bounded size.

        ``running`` names cumulative sums of integer amounts, which reset in every range. A value
        frequent enough to fill a range is also a split point, so rows on splits are pre-aggregated.
        """
        value = quote(self.order)
        keys = [*self.by, "_range", self.order]
        lower_bound = f"{double_array_literal(self.splits)}[_range]"
        is_on_split = F.expr(f"{value} <=> {lower_bound} OR {value} >= double('inf')")
        sums = (F.sum(name).alias(name) for name in self.amounts)
        df = self.rows.where(is_on_split).groupBy(*keys).agg(*sums)
        df = df.unionByName(self.rows.where(~is_on_split))
        running_cols = dict.fromkeys(running, F.lit(None).cast("bigint"))
        return df.repartition(self.tasks, *self.by, "_range").mapInArrow(
            partial(_aggregate_partition, keys, running),
            df.withColumns(running_cols).schema.toNullable(),
        )

    def running_totals(self, running: Mapping[str, str]) -> DataFrame:
        """Return the result of :meth:`tally` with cumulative sums that span the whole group."""
        offsets_df = _compute_range_offsets(
            self.rows, running, self.by, F.asc("_range")
        )
        return (
            join_lookup(self.tally(running), offsets_df, [*self.by, "_range"])
            .withColumns(
                {name: F.col(f"_before_{name}") + F.col(name) for name in running}
            )
            .select(*self.by, self.order, *self.amounts, *running)
        )


@contextmanager
def value_ranges(
    df: DataFrame, order: str, amounts: Mapping[str, Column], by: Sequence[str] = ()
) -> Iterator[ValueRanges]:
    """Read ``df`` once and bucket ``order`` into ranges, whose number grows with the row count.

    Results derived from the ranges must be materialized inside the ``with`` block.
    """
    # Adding zero turns -0.0 into 0.0, so that the two share a range.
    value = F.expr(f"double({quote(order)}) + 0D").alias(order)
    projected_df = df.select(
        *by, value, *(amount.alias(name) for name, amount in amounts.items())
    )
    with stashed(projected_df) as materialized_df:
        n_rows = materialized_df.count()
        n_tasks = estimate_num_tasks(df.sparkSession, n_rows, RANKED_ROWS_PER_TASK)
        splits = _sample_splits(materialized_df, order, n_rows, n_tasks)
        bucketed_df = with_range_id(materialized_df, order, splits, "_range")
        yield ValueRanges(bucketed_df, order, by, list(amounts), splits, n_tasks)


def _aggregate_partition(
    keys: Sequence[str], running: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's non-key columns by ``keys`` and add ``running`` totals along the last key."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    rows, group_ids = pa.concat_batches(batches), 0
    for name in keys[:-1]:
        encoded = rows[name].dictionary_encode(null_encoding="encode")
        group_ids, _ = pd.factorize(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
    values = np.asarray(rows[keys[-1]])
    order = np.argsort(values)
    order = order[
        np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max()))[order], kind="stable"
        )
    ]
    group_ids = group_ids[order]
    values = values[order]
    starts = np.flatnonzero(
        np.r_[True, (group_ids[1:] != group_ids[:-1]) | (values[1:] != values[:-1])]
    )

    aggregated = {name: rows[name].take(order[starts]) for name in keys}
    for name in rows.schema.names[len(keys) :]:
        all_null = np.logical_and.reduceat(
            np.asarray(rows[name].is_null())[order], starts
        )
        sums = np.add.reduceat(np.asarray(rows[name].fill_null(0))[order], starts)
        aggregated[name] = pa.array(sums, mask=all_null)
    sizes = np.bincount(group_ids[starts])
    for name, amount_col in running.items():
        prefix_sums = np.r_[
            0, np.cumsum(np.asarray(aggregated[amount_col].fill_null(0)))
        ]
        aggregated[name] = prefix_sums[1:] - prefix_sums[
            np.cumsum(sizes) - sizes
        ].repeat(sizes)
    yield from pa.table(aggregated).to_batches(RANGE_CHUNK)


def explode_range(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row with ``name`` from 0 to ``count_col - 1``, splitting long ranges across tasks."""
    last = f"{quote(count_col)} - 1"
    return (
        df.where(f"{last} >= 0")
        .selectExpr("*", f"explode(sequence(0L, {last}, {RANGE_CHUNK})) AS _first")
        .repartition(get_parallelism(df.sparkSession), *df.columns, "_first")
        .selectExpr(
            *map(quote, df.columns),
            f"explode(sequence(_first, least(_first + {RANGE_CHUNK - 1}, {last}))) {quote(name)}",
        )
    )
