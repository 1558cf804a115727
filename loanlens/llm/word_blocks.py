"""A corpus materialised as blocks of word hashes, for multi-pass operators.

Each block packs several megabytes of whole documents into one row. It is tokenised once, is less
than half the size of its raw text, and can be joined to per-shard lookup results for its words.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.ragged import Words, iter_chunk_slices, hash_strings, hash_windows
from loanlens.llm.scratch import ScratchSpace, ScratchTable

BLOCK_BYTES = 8 * 2**20

# Sentinels that pad the start and end of a text. No word hashes to these values.
BEGIN, END = np.uint64(1), np.uint64(2)


@dataclass(frozen=True)
class Block:
    """A decoded block: document ``ids`` and ``lengths``, and their concatenated hashed ``words``."""

    number: int
    ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, i: int) -> "Block":
        """Decode row ``i`` of a stored table of blocks."""
        lengths = batch["lengths"][i].values.to_numpy()
        byte_planes = pa.decompress(
            batch["codes"][i].as_buffer(), 4 * int(lengths.sum()), "zstd"
        )
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        word_hashes = np.frombuffer(batch["vocabulary"][i].as_py(), "<u8")[codes]
        return cls(
            batch["block"][i].as_py(), batch["ids"][i].values, lengths, word_hashes
        )

    def windows(self, width: int, left_padding: int, counts: np.ndarray) -> np.ndarray:
        """Hash the first ``counts`` sliding windows of each document.

        Each document is prefixed with ``left_padding`` ``BEGIN`` sentinels and right-padded with ``END``.
        """
        sizes = np.maximum(counts + width - 1, left_padding + self.lengths)
        segment_lengths = (
            np.full(len(sizes), left_padding),
            self.lengths,
            sizes - left_padding - self.lengths,
        )
        padded = _repeat_per_document([BEGIN, BEGIN, END], segment_lengths)
        padded[_repeat_per_document([False, True, False], segment_lengths)] = self.words
        hashes = hash_windows(padded, width)
        return hashes[
            _repeat_per_document([True, False], (counts, sizes - counts))[: len(hashes)]
        ]


@dataclass(frozen=True)
class WordBlocks:
    """Blocks stored in one or more scratch tables."""

    tables: tuple[ScratchTable, ...]

    @classmethod
    def store(
        cls, scratch: ScratchSpace, df: DataFrame, fold: Callable[[pa.Array], pa.Array]
    ) -> "WordBlocks":
        """Store ``id`` and non-null ``text`` as blocks, split on whitespace and normalised by ``fold``."""
        schema = (
            f"block bigint, ids array<{df.schema['id'].dataType.simpleString()}>, "
            "lengths array<bigint>, n_words bigint, vocabulary binary, codes binary"
        )
        blocks_df = df.mapInArrow(partial(_encode_blocks, fold, BLOCK_BYTES), schema)
        metrics = {"n_docs": F.sum(F.size("lengths")), "n_words": F.sum("n_words")}
        return cls((scratch.store("blocks", blocks_df, **metrics),))

    def __add__(self, other: "WordBlocks") -> "WordBlocks":
        return WordBlocks(self.tables + other.tables)

    @property
    def df(self) -> DataFrame:
        """All blocks as a single DataFrame."""
        first_df = self.tables[0].df
        return first_df.sparkSession.read.schema(first_df.schema).parquet(
            *(t.path for t in self.tables)
        )

    @property
    def id_type(self) -> str:
        """The SQL type of the document ids."""
        return self.tables[0].df.schema["ids"].dataType.elementType.simpleString()

    @property
    def n_docs(self) -> int:
        """The number of documents."""
        return sum(table.figures["n_docs"] or 0 for table in self.tables)

    @property
    def n_words(self) -> int:
        """The total word count."""
        return sum(table.figures["n_words"] or 0 for table in self.tables)


def _repeat_per_document(values: list, lengths: tuple[np.ndarray, ...]) -> np.ndarray:
    """Repeat each value by its per-document run length, concatenated in document order."""
    return np.repeat(np.tile(values, len(lengths[0])), np.column_stack(lengths).ravel())


def _encode_blocks(
    fold: Callable[[pa.Array], pa.Array],
    max_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], max_bytes):
            ids = batch["id"][chunk]
            words = Words.split(batch["text"][chunk].cast(pa.string()))
            # With frequent words first, the high bytes of most codes are zero and compress well.
            order = np.argsort(-np.bincount(words.codes), kind="stable")
            codes = np.argsort(order).astype("<i4")[words.codes]
            byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.record_batch(
                {
                    "block": [uuid.uuid4().int % 2**62],
                    "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                    "lengths": [words.counts],
                    "n_words": [len(codes)],
                    "vocabulary": [
                        hash_strings(fold(words.vocabulary))[order].tobytes()
                    ],
                    "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
                }
            )
