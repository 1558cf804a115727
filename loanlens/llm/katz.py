"""Distributed training and scoring for a Katz backoff language model of any order.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context
count. For an unseen n-gram, it is the context's backoff weight times the lower-order probability.
The weight is the mass reserved by discounting, divided by the lower-order mass of the words never
observed in that context, so each conditional distribution sums to exactly one. The mass reserved
at the unigram level is assigned to the unknown word.

Counts and backoff weights are stored in sharded tables (see :mod:`loanlens.llm.shards`). No n-gram
is pruned, and only the count-of-counts are collected to the driver.
"""

import json
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.columns import column, sanitize_text
from loanlens.llm.ragged import lengths_to_offsets, row_sums
from loanlens.llm.scratch import ScratchSpace
from loanlens.llm.shards import (
    LookupGetter,
    LookupResults,
    VarintCodec,
    DoubleCodec,
    ShardedTable,
    map_blocks,
    sum_by_key,
)
from loanlens.llm.word_blocks import Block, WordBlocks
from loanlens.sources import files

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_CODECS = {"counts": VarintCodec(), "contexts": DoubleCodec(2)}


def tokenize(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> WordBlocks:
    """Split documents on ASCII whitespace, lowercase A-Z, and store them for fitting or scoring."""
    text_df = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    return WordBlocks.store(
        ScratchSpace(docs.sparkSession, "tokens"), text_df, pc.ascii_lower
    )


def good_turing_discounts(n: np.ndarray) -> list[float]:
    """Return the Katz discount factor for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    The last factor also applies to all larger counts. ``n[r]`` is the number of n-grams seen ``r``
    times. If sparse data produces a factor outside (0, 1], that count is not discounted.
    """
    r = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1]
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
    return [1.0, *np.where((factors > 0) & (factors <= 1), factors, 1.0).tolist(), 1.0]


@dataclass(frozen=True)
class KatzParameters:
    """Per-order discounts and corpus totals, small enough to serialize with each task."""

    discounts: list[list[float]]
    n_tokens: int
    n_types: int
    freed_tokens: float

    def factors(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount factor for each count."""
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def probabilities(self, order: int, answered: LookupGetter) -> np.ndarray:
        """Return the probability of each token in a block, given the previous ``order - 1``."""
        if order == 1:
            total, reserved = _reserve_unseen_mass(self.n_tokens, self.freed_tokens)
            backoff_probs = reserved / total
        else:
            backoff_probs = self.probabilities(order - 1, answered)
            total, log_weight = answered(f"contexts-{order}").T
            backoff_probs *= np.exp(log_weight)
        counts = answered(f"counts-{order}")
        discounted = self.factors(order, counts) * counts
        return np.where(counts, discounted / np.maximum(total, 1), backoff_probs)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: its parameters and the per-order ``counts-n`` and ``contexts-n`` tables."""

    estimates: KatzParameters
    tables: dict[str, ShardedTable]

    @classmethod
    def fit(cls, blocks: WordBlocks, order: int = 2) -> "KatzModel":
        """Fit a model on all documents, including duplicates, appending an end token to each.

        A model fitted on an empty corpus contains only the unknown word, with probability 1.
        """
        if order < 1:
            raise ValueError("the order of a language model is at least 1")
        scratch = ScratchSpace(blocks.df.sparkSession, "katz-model", "zstd")

        def materialize(name: str, table: ShardedTable) -> dict[str, ShardedTable]:
            return {name: replace(table, df=scratch.store(name, table.df).df)}

        tables = {}
        for n in range(1, order + 1):
            tables |= materialize(
                f"counts-{n}", sum_by_key(blocks, partial(_ngram_count_terms, n))
            )
        histograms = [_count_of_counts(table) for table in tables.values()]
        discounts = [good_turing_discounts(histogram) for histogram in histograms]
        reserved = sum(
            r * histograms[0][r] * (1 - factor) for r, factor in enumerate(discounts[0])
        )
        n_tokens = blocks.n_words + blocks.n_docs
        model = cls(
            KatzParameters(
                discounts, n_tokens, int(histograms[0].sum()), float(reserved)
            ),
            tables,
        )

        lookups: dict[str, LookupResults] = {}
        for n in range(2, order + 1):
            lookups |= model._ask(scratch, blocks, skip=lookups)
            terms_fn = partial(_context_terms, model.estimates, n)
            table = sum_by_key(
                blocks,
                terms_fn,
                DoubleCodec(3),
                _compute_backoff_weights,
                _CODECS["contexts"],
                lookups,
            )
            model = replace(
                model, tables=model.tables | materialize(f"contexts-{n}", table)
            )
        scratch.drop(*(lookup.table for lookup in lookups.values()))
        return model

    def score(self, blocks: WordBlocks, id_col: str = "doc_id") -> DataFrame:
        """Return one row per document with its ``log10_probability`` under the model.

        ``n_tokens`` includes the end token, and ``n_known`` counts tokens seen in training.
        ``add_one_log10`` is a baseline score from add-one smoothed unigrams. Null or empty text is
        scored as just the end token, and long text is not truncated. Duplicate rows are scored
        separately and null ids are preserved. Empty input produces an empty result.
        """
        lookups = self._ask(
            ScratchSpace(blocks.df.sparkSession, "katz-scores", "zstd"), blocks, skip={}
        )
        schema = (
            f"id {blocks.id_type}, n_tokens bigint, n_known bigint, "
            "add_one_log10 double, log10_probability double"
        )
        scores = map_blocks(
            blocks, partial(_score_block, self.estimates), schema, lookups
        )
        return scores.withColumnRenamed("id", id_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        for name, table in self.tables.items():
            table.df.write.parquet(f"{path}/{name}")
        shard_counts = {name: table.n_shards for name, table in self.tables.items()}
        metadata = {"estimates": asdict(self.estimates), "shards": shard_counts}
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        tables = {}
        for name, n_shards in metadata["shards"].items():
            codec = _CODECS[name.split("-")[0]]
            tables[name] = ShardedTable(
                spark.read.parquet(f"{path}/{name}"), n_shards, codec
            )
        return cls(KatzParameters(**metadata["estimates"]), tables)

    def _ask(
        self, scratch: ScratchSpace, blocks: WordBlocks, skip: dict
    ) -> dict[str, LookupResults]:
        lookups = {}
        for name, table in self.tables.items():
            if name not in skip:
                kind, order = name.split("-")
                key_fn = partial(
                    _ngram_keys if kind == "counts" else _context_keys, int(order)
                )
                lookups[name] = table.ask(scratch, blocks, key_fn)
        return lookups


def _ngram_keys(order: int, block: Block) -> np.ndarray:
    """Return the key of the n-gram ending at each token."""
    return block.windows(order, order - 1, block.lengths + 1)


def _context_keys(order: int, block: Block) -> np.ndarray:
    """Return the key of each token's context (the previous ``order - 1`` tokens)."""
    return block.windows(order - 1, order - 1, block.lengths + 1)


def _ngram_count_terms(
    order: int, block: Block, _: LookupGetter
) -> tuple[np.ndarray, None]:
    return _ngram_keys(order, block), None


def _count_of_counts(table: ShardedTable) -> np.ndarray:
    """Return a histogram of n-gram counts. The last bin holds all larger counts."""
    n_bins = MAX_DISCOUNTED_COUNT + 3

    def build_histogram(counts: np.ndarray) -> pa.RecordBatch:
        n = np.bincount(np.minimum(counts, n_bins - 1), minlength=n_bins)
        return pa.record_batch({"r": np.arange(n_bins), "n": n})

    histogram = dict(
        table.map_values(build_histogram, "r bigint, n bigint")
        .groupBy("r")
        .sum("n")
        .collect()
    )
    return np.array([histogram.get(r, 0) for r in range(n_bins)], np.float64)


def _reserve_unseen_mass(total, reserved):
    """Add a pseudocount of one where nothing was discounted, to avoid zero probabilities."""
    return total + (reserved == 0), reserved + (reserved == 0)


def _context_terms(
    estimates: KatzParameters, order: int, block: Block, answered: LookupGetter
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's contribution to its context's count, reserved count and lower-order mass.

    An n-gram seen c times in training contributes 1/c of its lower-order probability per
    occurrence, so that probability is counted exactly once.
    """
    lower_order_probs = estimates.probabilities(order - 1, answered)
    counts = answered(f"counts-{order}")
    terms = (
        np.ones(len(counts)),
        1 - estimates.factors(order, counts),
        lower_order_probs / counts,
    )
    return _context_keys(order, block), np.column_stack(terms)


def _compute_backoff_weights(
    keys: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    total, reserved = _reserve_unseen_mass(sums[:, 0], sums[:, 1])
    unseen_mass = np.maximum(1 - sums[:, 2], np.finfo(float).eps)
    return keys, np.column_stack([total, np.log(reserved / total / unseen_mass)])


def _score_block(
    estimates: KatzParameters, block: Block, answered: LookupGetter
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(block.lengths + 1)
    counts = answered("counts-1")
    add_one_probs = (counts + 1) / (estimates.n_tokens + estimates.n_types + 1)
    katz_probs = estimates.probabilities(len(estimates.discounts), answered)
    return pa.record_batch(
        {
            "id": block.ids,
            "n_tokens": block.lengths + 1,
            "n_known": row_sums(counts > 0, offsets),
            "add_one_log10": row_sums(np.log10(add_one_probs), offsets),
            "log10_probability": row_sums(np.log10(katz_probs), offsets),
        }
    )
