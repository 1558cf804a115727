"""Bounded-space online bin packing of tokenised documents into training sequences.

Each task streams over its documents with a fixed number of open windows. A piece is assigned to
the best-fitting window; if none fits, the fullest window is emitted to free a slot. Windows still
open at the end of a task are marked as leftovers. These are the only rows that are shuffled: they
are repacked in groups of ``FAN_IN`` tasks, level by level, until a single task merges the rest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.llm.columns import column, sanitize_text
from loanlens.llm.encoding import ID_TYPE, TextEncoder
from loanlens.llm.ragged import iter_chunk_slices
from loanlens.llm.scratch import ScratchSpace

FAN_IN = 16

_WINDOWS_PER_BATCH = 256
_TASK_BITS, _COUNTER_BITS = 28, 30


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, offset: int, length: int) -> "Piece":
        """Return a slice of at most ``length`` ids, starting at ``offset`` within this piece."""
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return self._replace(start=self.start + offset, ids=ids)


@dataclass(eq=False)
class PackingWindow:
    """A training sequence being filled with pieces."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits, and return the remainder."""
        head = piece.part(0, self.room)
        self.pieces.append(head)
        self.room -= head.length
        return piece.part(head.length, piece.length)


@dataclass(frozen=True)
class SequencePacker:
    """Best-fit bin packer over ``open_windows`` windows of ``capacity`` tokens each.

    A window with more than ``max_padding`` free tokens is filled with the head of the piece that
    did not fit before it is emitted. If ``max_padding`` equals the capacity, only documents longer
    than a window are split.
    """

    capacity: int = 4096
    open_windows: int = 32
    max_padding: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "packing needs at least one window with room for one token"
            )

    def pack(self, pieces: Iterable[Piece], last: bool) -> Iterator[PackingWindow]:
        """Yield windows as they fill, then the rest: merged if ``last``, otherwise as leftovers."""
        windows: list[PackingWindow] = []
        for piece in pieces:
            for offset in range(0, piece.length, self.capacity):
                yield from self._place(piece.part(offset, self.capacity), windows)
        if last:
            yield from self._merge(windows)
        else:
            for window in windows:
                window.leftover = True
                yield window

    def _place(
        self, piece: Piece, windows: list[PackingWindow]
    ) -> Iterator[PackingWindow]:
        if piece.length == self.capacity:
            yield PackingWindow(0, [piece])
            return
        while not (
            candidates := [window for window in windows if window.room >= piece.length]
        ):
            if len(windows) < self.open_windows:
                windows.append(PackingWindow(self.capacity))
                continue
            fullest = min(windows, key=lambda window: window.room)
            if fullest.room > self.max_padding:
                piece = fullest.take(piece)
            windows.remove(fullest)
            yield fullest
        best_fit = min(candidates, key=lambda window: window.room)
        best_fit.take(piece)
        if not best_fit.room:
            windows.remove(best_fit)
            yield best_fit

    def _merge(self, windows: list[PackingWindow]) -> Iterator[PackingWindow]:
        """Fill the fullest window from the emptiest until at most one exceeds ``max_padding``."""
        windows = sorted(windows, key=lambda window: window.room)
        while len(windows) > 1:
            if windows[0].room <= self.max_padding:
                yield windows.pop(0)
                continue
            emptiest = windows[-1]
            piece = emptiest.pieces.pop()
            emptiest.room += piece.length
            if (remainder := windows[0].take(piece)).length:
                emptiest.take(remainder)
            if not emptiest.pieces:
                windows.pop()
        yield from windows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    packer: SequencePacker = SequencePacker(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack all documents. Each token appears in exactly one of the returned pieces.

    A piece has the document's id, ``doc_tokens`` (including ``end_id``), its ``start`` in the
    document, ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and its
    ``offset`` in that sequence. At most one sequence has over ``packer.max_padding`` free tokens.

    A null or empty text encodes to just ``end_id``, and a long text is split into full windows
    plus a remainder. Every row is packed, so duplicate rows and null ids are preserved. Ties
    between windows go to the oldest. Other columns are not read, and empty input produces no
    pieces. The packing depends on the input's partitioning; it is materialized before being
    returned, so it cannot change when an executor is lost.
    """
    rows = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = StructType.fromDDL(
        f"id {rows.schema['id'].dataType.simpleString()}, doc_tokens bigint, start bigint, "
        "ids binary, length bigint, sequence_id bigint, offset bigint, task int, leftover boolean"
    )
    to_batches = partial(_windows_to_batches, schema=to_arrow_schema(schema))
    tokenise = partial(
        _tokenise_batches, Path(tokenizer_path).read_text("utf-8"), end_id
    )
    scratch = ScratchSpace(docs.sparkSession, "packing")

    def store_level(source: DataFrame, to_pieces, level: int, last: bool):
        packed = source.mapInArrow(
            lambda batches: to_batches(packer.pack(to_pieces(batches), last), level),
            schema,
        )
        return scratch.store(
            "pieces", packed, last_open=F.expr("max(IF(leftover, task, NULL))")
        )

    levels = [store_level(rows, tokenise, 0, last=False)]
    while (max_leftover_task := levels[-1].figures["last_open"]) is not None:
        n_partitions = max_leftover_task // FAN_IN + 1
        leftovers = (
            levels[-1]
            .df.where("leftover")
            .repartitionById(n_partitions, F.expr(f"int(task div {FAN_IN})"))
            .sortWithinPartitions(F.desc("length"), "sequence_id", "offset")
        )
        levels.append(
            store_level(leftovers, _read_pieces, len(levels), last=n_partitions == 1)
        )
    pieces = reduce(
        DataFrame.union, (level.df.where("NOT leftover") for level in levels)
    )
    return pieces.drop("task", "leftover").withColumnRenamed("id", id_col)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its piece ``lengths`` and its padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    unpadded_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    ids = F.rpad(
        unpadded_ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("lengths"),
        ids.alias("ids"),
    )


def _tokenise_batches(
    definition: str, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Piece]:
    encoder = None
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    for batch in batches:
        encoder = encoder or TextEncoder(definition)
        for chunk in iter_chunk_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][chunk].cast(pa.string()))
            for doc_id, ids in zip(
                batch["id"][chunk].to_pylist(), encoded, strict=True
            ):
                yield Piece(
                    doc_id, len(ids) // ID_TYPE.itemsize + 1, 0, ids + end_bytes
                )


def _read_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        fields = (
            batch[name].to_pylist() for name in ("id", "doc_tokens", "start", "ids")
        )
        yield from map(Piece, *fields)


def _windows_to_batches(
    windows: Iterator[PackingWindow], level: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert windows to Arrow batches with one row per piece.

    Sequence ids combine the level, partition id and a counter to be unique without coordination.
    """
    partition_id = TaskContext.get().partitionId()
    indexed_windows = enumerate(
        windows, (level << _TASK_BITS | partition_id) << _COUNTER_BITS
    )
    while batch := list(islice(indexed_windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, window in batch:
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (
                        *piece,
                        piece.length,
                        sequence_id,
                        offset,
                        partition_id,
                        window.leftover,
                    )
                )
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema)
