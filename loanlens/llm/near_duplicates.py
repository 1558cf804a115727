"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

Each word shingle is weighted by its count in the text times its smoothed inverse document
frequency, so boilerplate contributes less than distinctive content. Improved consistent weighted
sampling (Ioffe, 2010) turns the weights into signatures, LSH banding generates candidate pairs, and
exact weighted Jaccard similarity verifies them. Identical texts are deduplicated first and count
as one text.
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanlens.llm.columns import column, document_key, temp_column_name, sanitize_text
from loanlens.llm.components import with_roots
from loanlens.llm.linking import (
    BITMAP_WORDS,
    find_bucket_members,
    cluster_similar_items,
)
from loanlens.llm.ragged import (
    hash_windows,
    mix64,
    lengths_to_offsets,
    row_sums,
    run_offsets,
)
from loanlens.llm.scratch import ScratchSpace, ScratchTable
from loanlens.llm.shards import LookupGetter, map_blocks, sum_by_key
from loanlens.llm.word_blocks import Block, WordBlocks

_SHINGLE_DTYPE = np.dtype([("key", "<u8"), ("weight", "<f4")])
_VARIATE_BITS = 14
_SHINGLE_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-7
_SIGNATURE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "bands": pa.list_(pa.int64()),
        "item": pa.struct({"total": pa.float64(), "shared": pa.binary()}),
        "outline": pa.struct(
            dict.fromkeys(("total", "private", "unit"), pa.float64())
            | dict.fromkeys(BITMAP_WORDS, pa.int64())
        ),
    }
)


@dataclass(frozen=True)
class WeightedMinHash:
    """Weighted MinHash LSH settings. The defaults miss 1 in 14,000 pairs at the threshold.

    A large group of near duplicates makes its own shingles frequent, so undamped IDF would let
    their few edits outweigh their shared content. ``idf_power`` dampens this effect.
    """

    threshold: float = 0.8
    bands: int = 24
    band_rows: int = 5
    shingle_words: int = 5
    idf_power: float = 0.5
    seed: int = 0

    def sample(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a weighted set.

        Two signatures match at a position with probability equal to the weighted Jaccard
        similarity of their sets.
        """
        r, log_c, beta = self._variates
        positions = np.arange(r.shape[1])
        min_log_a = np.full(len(positions), np.inf)
        signature = np.zeros(len(positions), np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            i, j, k = (
                keys[batch] >> n * _VARIATE_BITS & 2**_VARIATE_BITS - 1
                for n in range(3)
            )
            rate, phase = r[i], beta[j]
            level = np.floor(
                np.log(weights[batch], dtype=np.float32)[:, None] / rate + phase
            )
            log_a = log_c[k] - rate * (level - phase + 1)
            min_rows = log_a.argmin(axis=0)
            samples = keys[batch][min_rows] + level[min_rows, positions].astype(
                np.int64
            ).view(np.uint64)
            is_new_min = log_a[min_rows, positions] < min_log_a
            min_log_a[is_new_min], signature[is_new_min] = (
                log_a[min_rows, positions][is_new_min],
                samples[is_new_min],
            )
        return mix64(signature)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """Hash each band of the signature to an LSH bucket key."""
        keys = hash_windows(signature, self.band_rows)[:: self.band_rows]
        return (keys + np.arange(self.bands, dtype=np.uint64)).view(np.int64)

    @cached_property
    def _variates(self) -> list[np.ndarray]:
        """Lookup tables for the three random variables, indexed by separate shingle key bits."""
        rng = np.random.default_rng(self.seed)
        shape = 2**_VARIATE_BITS, self.bands * self.band_rows
        r, c = rng.standard_exponential((2, 2, *shape), np.float32).sum(axis=1)
        return [r, np.log(c), rng.random(shape, np.float32)]


def cluster_near_duplicates(
    docs: DataFrame,
    search: WeightedMinHash = WeightedMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``class_id``, ``class_size`` and ``kept`` flag of each input row.

    A cluster is a connected component of similar texts. Its smallest id becomes the ``class_id``,
    and that row is kept. Case and spacing are ignored, and long texts are compared in full. A text
    shorter than a shingle counts as one shingle, so null, empty and blank texts form one cluster.
    Rows with the same id and text get the same result. Other columns are not read, and empty input
    produces an empty result.
    """
    scratch = ScratchSpace(docs.sparkSession, "near-duplicates")
    rows, clusters = _build_duplicate_clusters(scratch, docs, search, id_col, text_col)
    representative = F.coalesce("first", _place())
    return clusters.join_to(rows.df, ["root"], "left").select(
        F.col("id").alias(id_col),
        representative["id"].alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (representative["doc"] == F.col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: WeightedMinHash = WeightedMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per cluster of :func:`cluster_near_duplicates`, even if that row is repeated.

    All columns are preserved unchanged.
    """
    scratch = ScratchSpace(docs.sparkSession, "near-duplicates")
    key_col = temp_column_name()
    rows, clusters = _build_duplicate_clusters(scratch, docs, search, id_col, text_col)
    duplicates = clusters.join_to(rows.df, ["root"]).where("first.doc != doc")
    duplicates = scratch.store(
        "copies", duplicates.select(F.col("doc").alias(key_col)).distinct()
    )
    unique_docs = docs.withColumn(
        key_col, document_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return unique_docs.join(duplicates.df, key_col, "left_anti").select(
        *map(column, docs.columns)
    )


def _place() -> Column:
    return F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc")


def _build_duplicate_clusters(
    scratch: ScratchSpace,
    docs: DataFrame,
    search: WeightedMinHash,
    id_col: str,
    text_col: str,
) -> tuple[ScratchTable, ScratchTable]:
    """Return every row with its ``root``, and the multi-row clusters with their ``first`` row."""
    text = sanitize_text(text_col)
    texts = docs.select(
        F.xxhash64(text).alias("id"), text.alias("text")
    ).dropDuplicates(["id"])
    signatures = _compute_signatures(scratch, texts, search)
    jaccard_udf = F.arrow_udf(_weighted_jaccard, "double")
    members, nodes = find_bucket_members(scratch, signatures.df)
    items = signatures.df.select("node", "item", "outline").join(
        nodes.hinted, "node", "left_semi"
    )
    components = cluster_similar_items(
        scratch, members, items, jaccard_udf, search.threshold - _ROUNDING_TOLERANCE
    )
    scratch.drop(signatures, nodes)

    rows = docs.select(
        column(id_col).alias("id"),
        document_key(id_col, text_col).alias("doc"),
        F.xxhash64(text).alias("node"),
    )
    rows = scratch.store("rows", with_roots(rows, components))
    clusters = rows.compact.groupBy("root").agg(
        F.min(_place()).alias("first"), F.count("*").alias("size")
    )
    return rows, scratch.store("classes", clusters.where("size > 1"))


def _compute_signatures(
    scratch: ScratchSpace, texts: DataFrame, search: WeightedMinHash
) -> ScratchTable:
    blocks = WordBlocks.store(scratch, texts, pc.utf8_lower)
    shingle_size = search.shingle_words
    frequencies = sum_by_key(
        blocks,
        lambda block, _: (_count_shingles(block, shingle_size)[0], None),
        finish=lambda keys, counts: (keys[counts > 1], counts[counts > 1]),
    )
    frequency_table = scratch.store("frequencies", frequencies.df)
    frequency_lookup = replace(frequencies, df=frequency_table.df).ask(
        scratch, blocks, lambda block: _count_shingles(block, shingle_size)[0]
    )
    signature_fn = partial(_compute_block_signatures, replace(search), blocks.n_docs)
    signatures_df = map_blocks(
        blocks,
        signature_fn,
        from_arrow_schema(_SIGNATURE_SCHEMA),
        {"frequency": frequency_lookup},
    )
    signatures = scratch.store("signatures", signatures_df)
    scratch.drop(*blocks.tables, frequency_table, frequency_lookup.table)
    return signatures


def _count_shingles(
    block: Block, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingle keys, their counts, and document offsets."""
    counts = np.maximum(block.lengths - shingle_size + 1, 1)
    keys = block.windows(shingle_size, 0, counts)
    offsets = lengths_to_offsets(counts)
    for doc_keys in np.split(keys, offsets[1:-1]):
        doc_keys.sort()
    is_run_start = np.zeros(len(keys) + 1, bool)
    is_run_start[run_offsets(keys)] = is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        keys[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _compute_block_signatures(
    search: WeightedMinHash, n_texts: int, block: Block, answered: LookupGetter
) -> pa.RecordBatch:
    """Compute signatures for the texts that could have a near duplicate.

    A text's similarity to any other is at most the fraction of its weight in shingles that occur
    in other texts. For the same reason, only those shingles are needed to verify a pair.
    """
    keys, counts, offsets = _count_shingles(block, search.shingle_words)
    doc_frequency = np.maximum(answered("frequency"), 1)
    shingles = np.empty(len(keys), _SHINGLE_DTYPE)
    shingles["key"] = keys
    shingles["weight"] = (
        counts * (1 + np.log((1 + n_texts) / (1 + doc_frequency))) ** search.idf_power
    )
    totals = row_sums(shingles["weight"], offsets)
    shared_fractions = (
        row_sums(shingles["weight"] * (doc_frequency > 1), offsets) / totals
    )
    rows = []
    for i in np.flatnonzero(shared_fractions >= search.threshold - _ROUNDING_TOLERANCE):
        doc_slice = slice(offsets[i], offsets[i + 1])
        shared = shingles[doc_slice][doc_frequency[doc_slice] > 1]
        unique_weight = totals[i] * (1 - shared_fractions[i])
        min_weight = float(shared["weight"].min())
        rows.append(
            {
                "node": block.ids[i].as_py(),
                "bands": search.band_keys(
                    search.sample(keys[doc_slice], shingles["weight"][doc_slice])
                ),
                "item": (totals[i], shared.tobytes()),
                "outline": (
                    totals[i],
                    unique_weight,
                    min_weight,
                    *_build_bitmap(shared["key"]),
                ),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _SIGNATURE_SCHEMA)


def _build_bitmap(keys: np.ndarray) -> list[int]:
    bits = np.zeros(64 * len(BITMAP_WORDS), bool)
    bits[keys % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64).tolist()


def _weighted_jaccard(first: pa.Array, second: pa.Array) -> pa.Array:
    intersections = np.zeros(len(first))
    for i, pair in enumerate(
        zip(first.field("shared"), second.field("shared"), strict=True)
    ):
        a, b = (np.frombuffer(shared.as_buffer(), _SHINGLE_DTYPE) for shared in pair)
        b = b.take(np.searchsorted(b["key"], a["key"]), mode="clip")
        intersections[i] = np.minimum(a["weight"], b["weight"])[
            a["key"] == b["key"]
        ].sum(dtype=float)
    totals = first.field("total").to_numpy() + second.field("total").to_numpy()
    return pa.array(intersections / (totals - intersections))
