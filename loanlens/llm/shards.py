"""Corpus-wide sums per hash key, in hash-partitioned tables that support per-block lookups.

One row per n-gram would shuffle several times the size of the corpus. Instead, each block
pre-aggregates its own keys, which also reduces skew from hot keys, and emits a single row per
shard with its keys packed as bytes. Spark groups those rows by shard to build a table, and
cogroups them with the table to serve lookups. The number of shards scales with the corpus, so
that each task handles about ``KEYS_PER_SHARD`` keys regardless of corpus size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.ragged import (
    argsort_keys,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    utf8_bytes,
)
from loanlens.llm.scratch import ScratchSpace, ScratchTable
from loanlens.llm.word_blocks import Block, WordBlocks

KEYS_PER_SHARD = 1_500_000

# Within a shard, keys are truncated to this many bytes: about one lookup in 10^8 collides.
KEY_BYTES = 6

KeyExtractor = Callable[[Block], np.ndarray]
LookupGetter = Callable[[str], np.ndarray]

_MESSAGE_SCHEMA = "block bigint, shard int, keys binary, values binary"


@dataclass(frozen=True)
class VarintCodec:
    """Codec for one non-negative integer per key, encoded as a varint with seven bits per byte."""

    def pack(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bytes and the byte offset of each value."""
        counts = counts.astype(np.int64)
        lengths = 1 + np.searchsorted(128 ** np.arange(1, 9), counts, side="right")
        offsets = lengths_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        remaining, positions = counts, offsets[:-1]
        while len(remaining):
            has_more = remaining > 127
            data[positions] = remaining & 127 | has_more << 7
            remaining = remaining[has_more] >> 7
            positions = positions[has_more] + 1
        return data, offsets

    def unpack(self, data: np.ndarray) -> np.ndarray:
        """Decode bytes produced by :meth:`pack`."""
        positions = np.flatnonzero(np.roll(data, 1) < 128)
        counts = np.zeros(len(positions), np.int64)
        rows = np.arange(len(positions))
        shift = 0
        while len(rows):
            counts[rows] |= (data[positions] & 127).astype(np.int64) << shift
            has_more = data[positions] > 127
            rows = rows[has_more]
            positions = positions[has_more] + 1
            shift = shift + 7
        return counts


@dataclass(frozen=True)
class DoubleCodec:
    """Codec for a row of ``width`` doubles per key."""

    width: int

    def pack(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bytes and the byte offset of each row."""
        data = np.ascontiguousarray(rows, "<f8").view(np.uint8).ravel()
        return data, np.arange(len(rows) + 1) * 8 * self.width

    def unpack(self, data: np.ndarray) -> np.ndarray:
        """Decode bytes produced by :meth:`pack`."""
        return data.view("<f8").reshape(-1, self.width)


Codec = VarintCodec | DoubleCodec


@dataclass(frozen=True)
class LookupResults:
    """The values looked up for each block's keys, materialised for use by :func:`map_blocks`."""

    table: ScratchTable
    keys_of: KeyExtractor
    codec: Codec


@dataclass(frozen=True)
class ShardedTable:
    """A table with one row per shard, holding its packed keys and values."""

    df: DataFrame
    n_shards: int
    codec: Codec

    def ask(
        self, scratch: ScratchSpace, blocks: WordBlocks, keys_of: KeyExtractor
    ) -> LookupResults:
        """Look up the keys of all blocks. Missing keys default to zeros.

        If there are far more keys to look up than the table holds, each shard is replicated and
        its requests are split across the replicas.
        """
        n_replicas = max(_estimate_shard_count(blocks) // self.n_shards, 1)
        requests_df = map_blocks(
            blocks,
            partial(_build_lookup_requests, keys_of, self.n_shards),
            _MESSAGE_SCHEMA,
        )
        requests_df = requests_df.withColumn(
            "part", F.pmod("block", n_replicas).cast("int")
        )
        replicas_df = self.df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        responses_df = (
            requests_df.groupBy("shard", "part")
            .cogroup(replicas_df.groupBy("shard", "part"))
            .applyInArrow(
                _make_lookup_handler(self.codec),
                "block bigint, shard int, values binary",
            )
        )
        return LookupResults(
            scratch.store("answers", responses_df), keys_of, self.codec
        )

    def map_values(
        self, func: Callable[[np.ndarray], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the values of each shard."""
        codec = self.codec

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield func(codec.unpack(_concat_binary(batch["values"][i : i + 1])))

        return self.df.select("values").mapInArrow(apply, schema)


def sum_by_key(
    blocks: WordBlocks,
    extract_key_values: Callable[
        [Block, LookupGetter], tuple[np.ndarray, np.ndarray | None]
    ],
    codec: Codec = VarintCodec(),
    finish: Callable[[np.ndarray, np.ndarray], tuple] = lambda keys, sums: (keys, sums),
    final_codec: Codec | None = None,
    lookups: Mapping[str, LookupResults] | None = None,
) -> ShardedTable:
    """Lazily sum by key the values that ``extract_key_values`` returns for each block.

    If the values are ``None``, keys are counted. ``finish`` may filter or transform the sums of a
    shard, but must keep the keys sorted.
    """
    n_shards, final_codec = _estimate_shard_count(blocks), final_codec or codec

    def aggregate_block(block: Block, get_lookup: LookupGetter) -> pa.RecordBatch:
        keys, sums = _aggregate_by_key(*extract_key_values(block, get_lookup))
        return _build_shard_messages(block, keys, *codec.pack(sums), n_shards)

    def reduce_shard(messages: pa.Table) -> pa.Table:
        values = codec.unpack(_concat_binary(messages["values"]))
        keys, sums = finish(
            *_aggregate_by_key(_unpack_keys(_concat_binary(messages["keys"])), values)
        )
        keys = _delta_encode(keys).tobytes()
        values = final_codec.pack(sums)[0].tobytes()
        return pa.table(
            {"shard": messages["shard"][:1], "keys": [keys], "values": [values]}
        )

    messages_df = map_blocks(blocks, aggregate_block, _MESSAGE_SCHEMA, lookups)
    shards_df = messages_df.groupBy("shard").applyInArrow(
        reduce_shard, "shard int, keys binary, values binary"
    )
    return ShardedTable(shards_df, n_shards, final_codec)


def map_blocks(
    blocks: WordBlocks,
    func: Callable[[Block, LookupGetter], pa.RecordBatch],
    schema: StructType | str,
    lookups: Mapping[str, LookupResults] | None = None,
) -> DataFrame:
    """Apply ``func`` to each block. Its second argument returns a named lookup's per-key values."""
    if not lookups:

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield func(Block.read(batch, i), {}.__getitem__)

        return blocks.df.mapInArrow(apply, schema)

    readers = {name: (lookup.keys_of, lookup.codec) for name, lookup in lookups.items()}

    def apply_with_lookups(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block.read(block_table, 0)

        def get_lookup(name: str) -> np.ndarray:
            keys_of, codec = readers[name]
            packed = responses.filter(pc.field("name") == name).sort_by("shard")[
                "values"
            ]
            return codec.unpack(_concat_binary(packed)).take(
                _dense_ranks(keys_of(block)), axis=0
            )

        return pa.Table.from_batches([func(block, get_lookup)])

    lookup_dfs = (
        lookup.table.df.withColumn("name", F.lit(name))
        for name, lookup in lookups.items()
    )
    responses_by_block = reduce(DataFrame.union, lookup_dfs).groupBy("block")
    return (
        blocks.df.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(apply_with_lookups, schema)
    )


def _estimate_shard_count(blocks: WordBlocks) -> int:
    return (blocks.n_words + blocks.n_docs) // KEYS_PER_SHARD + 1


def _aggregate_by_key(
    keys: np.ndarray, values: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their sums, or their counts if ``values`` is ``None``."""
    if values is None:
        keys = np.sort(keys)
        group_offsets = run_offsets(keys)
        return keys[group_offsets[:-1]], np.diff(group_offsets)
    order = argsort_keys(keys)
    keys = keys[order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(values.take(order, axis=0), starts)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order = argsort_keys(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = offsets_to_row_indices(run_offsets(keys[order]))
    return ranks


def _build_lookup_requests(
    keys_of: KeyExtractor, n_shards: int, block: Block, _: LookupGetter
) -> pa.RecordBatch:
    keys = _aggregate_by_key(keys_of(block), None)[0]
    return _build_shard_messages(
        block, keys, np.empty(0, np.uint8), np.zeros(len(keys) + 1, int), n_shards
    )


def _make_lookup_handler(codec: Codec) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def handle_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        values = codec.unpack(_concat_binary(shard["values"]))
        values = np.concatenate(
            [values, np.zeros((1, *values.shape[1:]), values.dtype)]
        )
        key_index = pd.Index(_delta_decode(_concat_binary(shard["keys"])))
        data, offsets = codec.pack(
            values[
                key_index.get_indexer(_unpack_keys(_concat_binary(requests["keys"])))
            ]
        )
        request_offsets = lengths_to_offsets(
            pc.binary_length(requests["keys"]).to_numpy() // KEY_BYTES
        )
        responses = _to_binary_array(data, offsets[request_offsets])
        return requests.select(["block", "shard"]).append_column("values", responses)

    return handle_requests


def _build_shard_messages(
    block: Block, keys: np.ndarray, data: np.ndarray, offsets: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one row per shard. Shards are key ranges, so sorted keys only need to be sliced."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )
    shard_offsets = run_offsets(shard_ids)
    return pa.record_batch(
        {
            "block": np.full(len(shard_offsets) - 1, block.number),
            "shard": shard_ids[shard_offsets[:-1]],
            "keys": _to_binary_array(_pack_keys(keys), shard_offsets * KEY_BYTES),
            "values": _to_binary_array(data, offsets[shard_offsets]),
        }
    )


def _pack_keys(keys: np.ndarray) -> np.ndarray:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].ravel()


def _unpack_keys(data: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    padded[:, :KEY_BYTES] = data.reshape(-1, KEY_BYTES)
    return padded.view("<u8").ravel()


def _delta_encode(keys: np.ndarray) -> np.ndarray:
    """Delta-encode sorted keys and split them into byte planes, so high bytes compress well."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    return _pack_keys(deltas).reshape(-1, KEY_BYTES).T.ravel()


def _delta_decode(data: np.ndarray) -> np.ndarray:
    return np.cumsum(_unpack_keys(data.reshape(KEY_BYTES, -1).T.ravel()))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_binary(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(packed):
        return np.empty(0, np.uint8)
    return utf8_bytes(pa.chunked_array(packed).cast(pa.binary()).combine_chunks())[0]
