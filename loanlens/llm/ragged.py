"""Batches of texts as ragged arrays, for the operators that run NumPy inside tasks.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 4 * 2**20

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    edges = np.ones(len(ordered) + 1, bool)
    edges[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(edges)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of an Arrow column of lists, row after row."""
    return pc.list_flatten(lists).to_numpy()


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and their offsets, without a copy."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ]
    return data, (offsets - offsets[0]).astype(np.int64)


def to_object_array(strings: pa.Array) -> np.ndarray:
    """A string column as Python strings."""
    return strings.to_numpy(zero_copy_only=False)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into even runs of whole texts, which bound the working memory of a task.

    A run exceeds ``max_bytes`` by at most its last text.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    parts = offsets[:-1] * -(-offsets[-1] // max_bytes) // max(offsets[-1], 1)
    return (slice(start, end) for start, end in pairwise(run_offsets(parts).tolist()))


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that applies ``compute`` to bounded chunks of non-null texts."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = (
            texts[part].cast(pa.string())
            for part in iter_chunk_slices(texts, max_bytes)
        )
        return pa.concat_arrays([compute(part) for part in parts])

    return F.arrow_udf(apply, returns)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys one to one, so that each bit depends on all the others."""
    keys = keys ^ keys >> 30
    keys *= _MIX_1
    keys ^= keys >> 27
    keys *= _MIX_2
    keys ^= keys >> 31
    return keys


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """The stable order of unsigned 64-bit fingerprints.

    NumPy sorts values several times faster than it finds their order. So positions ride along in
    place of the lowest bits, and a second sort, on nearly ordered keys, settles those bits.
    """
    spare = 64 - int(keys.max(initial=1)).bit_length()
    place_bits = len(keys).bit_length()
    packed = keys << spare >> place_bits << place_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    order = (packed & 2**place_bits - 1).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit fingerprint of each string."""
    encoded = to_object_array(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_windows(tokens: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of the ``width`` tokens from each position at which that many remain."""
    count = max(len(tokens) - width + 1, 0)
    keys = tokens[:count].copy()
    for step in range(1, width):
        keys *= _GOLDEN
        keys += tokens[step : step + count]
    return mix64(keys)


@dataclass(frozen=True)
class Words:
    """The words of some texts, as codes into their vocabulary.

    Work on single words is done once per vocabulary entry and then gathered through ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space."""
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        filled = pc.binary_length(words).to_numpy() > 0
        if not filled.all():
            words = words.filter(filled)
            offsets = lengths_to_offsets(filled)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def totals(self, per_entry: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a value given per vocabulary entry."""
        return row_sums(per_entry[self.codes], self.offsets)
