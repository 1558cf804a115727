"""A weakly supervised quality classifier that needs no manual labels.

1. Overlapping labelling functions vote on every document, and Spark counts each vote pattern.
2. Expectation-maximisation on those counts estimates the accuracy of each labelling function.
3. The resulting posteriors are soft labels for a logistic model on hashed word, word shape and
   repetition features. Shards of a bounded sample are fitted in parallel and their weights averaged.
4. Only the linear model is used for scoring. It generalises to documents on which the labelling
   functions abstain, and learns words that correlate with low quality.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.columns import sanitize_text
from loanlens.llm.ragged import to_list_array, iter_chunk_slices, mix64, make_text_udf
from loanlens.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    logistic,
    apply_labelling_functions,
)
from loanlens.llm.word_traits import WordFeatures
from loanlens.runtime import collect_bounded
from loanlens.sources.stored import Stored

HASH_BITS = 18
TRAINING_ROWS = 20_000
SHARD_ROWS = 2_000

STEPS = 120
STEP_SIZE = 2.0
MOMENTUM = 0.9
L2_PENALTY = 1e-5

# Added to the word count when computing frequencies, to down-weight very short texts.
_PADDING_WORDS = 10
_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class QualityClassifier(Stored):
    """A label model and the hashed linear scorer trained on its posteriors."""

    labels: LabelModel
    weights: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        training_rows: int = TRAINING_ROWS,
    ) -> "QualityClassifier":
        """Fit the label model on all rows, and the scorer on at most ``training_rows`` texts.

        Duplicate rows all count towards the votes, but texts are deduplicated for training.
        Sampling is by text hash, so the model does not depend on the input partitioning. An empty
        input gives all-zero weights.
        """
        texts = docs.select(sanitize_text(text_col).alias("text"))
        votes_udf = make_text_udf(
            partial(_compute_votes, labellers), "array<tinyint>", _CHUNK_BYTES
        )
        pattern_counts = texts.groupBy(votes_udf("text").alias("votes")).count()
        pattern_counts = sorted(collect_bounded(pattern_counts, "patterns of votes"))
        patterns = np.array([row["votes"] for row in pattern_counts]).reshape(
            -1, len(labellers)
        )
        counts = np.array([row["count"] for row in pattern_counts], np.float64)
        labels = LabelModel.fit(patterns, counts)

        sample_size = max(min(training_rows, int(counts.sum())), 1)
        n_shards = -(-sample_size // SHARD_ROWS)
        fit_shard = partial(_fit_shard, labels, labellers, training_rows // n_shards)
        avg_weights = (
            texts.filter(
                F.pmod(F.xxhash64("text"), max(int(counts.sum()), 1)) < sample_size
            )
            .distinct()
            .repartitionById(n_shards, F.pmod(F.hash("text"), n_shards))
            .sortWithinPartitions(F.xxhash64("text"))
            .mapInArrow(fit_shard, "feature bigint, weight double")
            .groupBy("feature")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
        )
        weights = np.zeros(2**HASH_BITS)
        weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
        return cls(labels, weights.tolist())

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``quality_score``, the probability that a text is clean.

        A text without words, such as a null or empty one, scores 0. Long texts are not truncated.
        Rows are scored independently, so duplicates and nulls in other columns need no special
        handling. An empty input gives an empty result.
        """
        return docs.withColumn("quality_score", self._scorer()(sanitize_text(text_col)))

    def keep(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""
        return docs.filter(self._scorer()(sanitize_text(text_col)) >= threshold)

    def _scorer(self):
        return make_text_udf(
            partial(_score_texts, np.array(self.weights)), "double", _CHUNK_BYTES
        )


def extract_hashed_features(
    features: WordFeatures,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return square-root frequencies and a bias term as a COO matrix (rows, columns, values)."""
    char_counts = (
        features.letters,
        features.symbols,
        features.punctuation,
        features.digits,
    )
    shapes = sum(np.minimum(count, 3) << 2 * i for i, count in enumerate(char_counts))
    shapes = (4 * shapes + 2 * features.shouted + features.capitalised)[
        features.words.codes
    ]
    groups = shapes, np.frexp(features.word_gaps)[1], np.frexp(features.phrase_gaps)[1]
    keys = [features.keys[features.words.codes]]
    keys += [
        mix64((4 * values + i + 1).astype(np.uint64)) for i, values in enumerate(groups)
    ]
    flat_indices = [
        features.doc << HASH_BITS | (key >> (64 - HASH_BITS)).astype(np.int64)
        for key in keys
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)

    rows, columns = np.divmod(flat_indices, 2**HASH_BITS)
    values = np.sqrt(counts / (features.n_words[rows] + _PADDING_WORDS))
    bias_rows = np.arange(len(features.n_words))
    return (
        np.r_[rows, bias_rows],
        np.r_[columns, 0 * bias_rows],
        np.r_[values, np.ones(len(bias_rows))],
    )


def _compute_votes(labellers: Sequence[LabellingFunction], texts: pa.Array) -> pa.Array:
    votes = apply_labelling_functions(WordFeatures(texts), labellers)
    return to_list_array(votes.ravel(), np.arange(len(texts) + 1) * len(labellers))


def _score_texts(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    features = WordFeatures(texts)
    rows, columns, values = extract_hashed_features(features)
    return pa.array(
        logistic(np.bincount(rows, values * weights[columns])) * (features.n_words > 0)
    )


def _fit_shard(
    labels: LabelModel,
    labellers: Sequence[LabellingFunction],
    most_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Minimise cross-entropy against the posteriors using gradient descent with momentum."""
    chunks, n_rows = [], 0
    for batch in batches:
        texts = batch["text"][: most_rows - n_rows].cast(pa.string())
        for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
            features = WordFeatures(texts[chunk_slice])
            rows, columns, values = extract_hashed_features(features)
            targets = labels.posterior(apply_labelling_functions(features, labellers))
            chunks.append((rows + n_rows, columns, values, targets))
            n_rows += len(targets)
    if not chunks:
        return
    rows, columns, values, targets = map(np.concatenate, zip(*chunks, strict=True))
    feature_ids, columns = np.unique(columns, return_inverse=True)
    weights, velocity = np.zeros((2, len(feature_ids)))
    for _ in range(STEPS):
        errors = logistic(np.bincount(rows, values * weights[columns])) - targets
        gradient = (
            np.bincount(columns, values * errors[rows]) / n_rows + L2_PENALTY * weights
        )
        velocity = MOMENTUM * velocity - STEP_SIZE * gradient
        weights = weights + velocity
    yield pa.record_batch({"feature": feature_ids, "weight": weights})
