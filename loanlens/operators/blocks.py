"""Numeric rows as dense blocks, for fits that pass over their data many times.

The rows are packed once and cached. A pass hands every block to a NumPy function inside the
tasks and merges the small results in a tree, so no single place receives more than
:data:`FAN_IN` of them. Many models can share a pass, which is what makes cross-validation,
penalty paths and searches cost little more than one fit.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sqltext import quote
from loanlens.runtime import cached

FAN_IN = 64
LARGE_RESULT_FAN_IN = 16
MAX_RESIDENT_CELLS = 4096

_PARTIALS_SCHEMA = "branch bigint, partial binary"


def add(left, right):
    """Add two results that are numbers, arrays, or equally shaped nests of them."""
    if isinstance(left, list | tuple):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


@dataclass(frozen=True)
class RowBlocks:
    """A table of ``block`` values, each an encoded array with one row per column of the data.

    A table that is not ``packed`` holds the data themselves, and each batch of it is a block.
    """

    table: DataFrame
    partitions: int
    packed: bool = True

    def flat_map(self, kernel: Callable, schema: str) -> DataFrame:
        """The record batches that ``kernel`` yields for every block, as a table."""
        packed = self.packed
        return self.table.mapInArrow(
            lambda batches: chain.from_iterable(
                map(kernel, _iter_blocks(batches, packed))
            ),
            schema,
        )

    def reduce(self, kernel: Callable, merge: Callable = add, bulky: bool = False):
        """Apply ``kernel`` to every block and merge the results; ``None`` without rows.

        ``bulky`` results, of megabytes each, are merged in smaller groups.
        """
        fan_in = LARGE_RESULT_FAN_IN if bulky else FAN_IN
        packed = self.packed

        def partial(branch: int, results: Iterator) -> Iterator[pa.RecordBatch]:
            for first in results:
                merged = pickle.dumps(reduce(merge, results, first))
                yield pa.record_batch(
                    {"branch": [branch // fan_in], "partial": [merged]}
                )

        def leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return partial(
                TaskContext.get().partitionId(),
                map(kernel, _iter_blocks(batches, packed)),
            )

        def node(group: pa.Table) -> pa.Table:
            results = map(_deserialize, group["partial"])
            return pa.Table.from_batches(partial(group["branch"][0].as_py(), results))

        partials, count = self.table.mapInArrow(leaf, _PARTIALS_SCHEMA), self.partitions
        while count > fan_in:
            partials = partials.groupBy("branch").applyInArrow(node, _PARTIALS_SCHEMA)
            count = -(-count // fan_in)
        results = [pickle.loads(row.partial) for row in partials.collect()]
        return reduce(merge, results) if results else None


@dataclass(frozen=True)
class LocalBlock:
    """A frequency table so small that passing over it needs no job."""

    block: np.ndarray

    def reduce(self, kernel: Callable, merge: Callable = add):
        """Apply ``kernel`` to the one block; ``None`` without rows."""
        return kernel(self.block) if self.block.size else None


def pack(df: DataFrame) -> DataFrame:
    """The numeric columns of ``df`` as a table of blocks. Nulls become NaN."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield serialize_block(as_matrix(batch))

    return _cast_to_double(df).mapInArrow(blocks, "block binary")


def single_pass_blocks(df: DataFrame) -> RowBlocks:
    """The blocks of ``df`` for a fit that reads them only once, straight from the rows."""
    rows = _cast_to_double(df)
    return RowBlocks(rows, rows.rdd.getNumPartitions(), packed=False)


@contextmanager
def cached_blocks(table: DataFrame) -> Iterator[RowBlocks]:
    """Keep a table of blocks cached for the length of a fit."""
    with cached(table):
        yield RowBlocks(table, table.rdd.getNumPartitions())


@contextmanager
def weighted_blocks(
    df: DataFrame, tabulate: bool = False
) -> Iterator[RowBlocks | LocalBlock]:
    """Blocks of ``df`` whose last row says how many rows of the data each entry stands for.

    With ``tabulate``, equal rows are counted first. That costs a shuffle, but features with few
    distinct values, such as a credit score, then shrink to a tiny frequency table. If the table
    turns out not to be tiny, it is processed like any other.
    """
    if not tabulate:
        with cached_blocks(pack(df.withColumn("_copies", F.lit(1)))) as blocks:
            yield blocks
        return
    cells = _cast_to_double(
        df.groupBy(*map(quote, df.columns)).agg(F.count("*").alias("_copies"))
    )
    head = cells.limit(MAX_RESIDENT_CELLS + 1).toArrow()
    if head.num_rows <= MAX_RESIDENT_CELLS:
        block = as_matrix(head)
        yield LocalBlock(block[:, np.lexsort(block)])
    else:
        with cached_blocks(pack(cells)) as blocks:
            yield blocks


def as_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Arrow columns as the rows of one array."""
    return np.array([np.asarray(column) for column in rows.columns])


def serialize_block(block: np.ndarray | tuple) -> pa.RecordBatch:
    """One row of a table of blocks, from a matrix or a tuple of matrices and numbers.

    A column that repeats its values is stored with a dictionary, which changes no bit. Flags,
    levels and rates then take a byte or two in the cache, much as they do in Parquet.
    """
    return pa.record_batch(
        {"block": [pickle.dumps(_encode(block), pickle.HIGHEST_PROTOCOL)]}
    )


def _encode(block):
    if isinstance(block, np.ndarray):
        return {
            "shape": block.shape,
            "kind": block.dtype,
            "columns": list(map(_dictionary_encode, block)),
        }
    return tuple(map(_encode, block)) if isinstance(block, tuple) else block


def _dictionary_encode(column: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """The distinct values and each row's place among them, or plain values if that is smaller."""
    places, distinct = pd.factorize(column.view(f"i{column.itemsize}"))
    if len(distinct) == 1:
        return column[:1], None
    places = places.astype(np.min_scalar_type(len(distinct)))
    if distinct.nbytes + places.nbytes >= column.nbytes:
        return column, None
    return distinct.view(column.dtype), places


def _decode(stored):
    if not isinstance(stored, dict):
        return tuple(map(_decode, stored)) if isinstance(stored, tuple) else stored
    matrix = np.empty(stored["shape"], stored["kind"])
    for column, (values, places) in zip(matrix, stored["columns"]):
        column[:] = values if places is None else values.take(places)
    return matrix


def _iter_blocks(batches: Iterator[pa.RecordBatch], packed: bool) -> Iterator:
    for batch in batches:
        yield from (
            map(_decode, map(_deserialize, batch["block"]))
            if packed
            else [as_matrix(batch)]
        )


def _deserialize(cell: pa.BinaryScalar):
    return pickle.loads(cell.as_buffer())


def _cast_to_double(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"double({name}) AS {name}" for name in map(quote, df.columns))
    )
