"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from loanlens.llm.katz import KatzModel, tokenize
from loanlens.llm.shards import VarintCodec
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

TRAINING_ROWS = (
    [(i, generate_text(i, 10 * i)) for i in range(40)]
    + [(50, "always this way")] * 9
    + EDGE_CASE_ROWS
)
HOLDOUT_ROWS = [
    (100, generate_text(100, 30_000)),
    (101, "ALWAYS this stranger"),
    (102, "always the way"),
]


def reference_tokenize(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


class ReferenceKatz:
    def __init__(self, texts, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for n in range(order):
                    self.after[context[n:]][word] += 1
        self.spectra = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            self.spectra[len(context)].update(counts.values())
        self.distribution = cache(self._distribution)

    def events(self, text):
        padded = ["begin"] * (self.order - 1) + reference_tokenize(text)
        return [
            (tuple(padded[i : i + self.order - 1]), w)
            for i, w in enumerate(reference_tokenize(text))
        ]

    def discount(self, context: tuple, r: int) -> float:
        n = self.spectra[len(context)]
        cutoff_correction = 6 * n[6] / n[1]
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - cutoff_correction) / (
            1 - cutoff_correction
        )
        return factor if r <= 5 and 0 < factor <= 1 else 1

    def _distribution(self, context: tuple) -> tuple[dict, float]:
        discounted_counts = {
            w: self.discount(context, r) * r for w, r in self.after[context].items()
        }
        total = self.after[context].total() + (discounted_counts == self.after[context])
        seen_probs = {w: count / total for w, count in discounted_counts.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], w) for w in seen_probs) if context else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word) -> float:
        seen_probs, backoff_weight = self.distribution(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))


def assert_scores_match_reference(spark, model: KatzModel, order: int) -> None:
    reference = ReferenceKatz([t for _, t in TRAINING_ROWS], order)
    texts = dict(TRAINING_ROWS + HOLDOUT_ROWS)
    unigram_counts = reference.after[()]
    rows = model.score(
        tokenize(create_documents_df(spark, TRAINING_ROWS + HOLDOUT_ROWS))
    ).collect()
    assert (
        len(rows) == len(TRAINING_ROWS + HOLDOUT_ROWS)
        and model.estimates.n_tokens == unigram_counts.total()
    )
    for row in rows:
        token_counts = [
            unigram_counts[token] for token in reference_tokenize(texts[row.doc_id])
        ]
        add_one_score = sum(
            math.log10((c + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for c in token_counts
        )
        expected = (
            len(token_counts),
            np.count_nonzero(token_counts),
            add_one_score,
            reference.score(texts[row.doc_id]),
        )
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_reference_probabilities_sum_to_one():
    model = ReferenceKatz([text for _, text in TRAINING_ROWS], 3)
    for context in [
        ("begin",) * 2,
        (b"of", b"the"),
        (b"always", b"this"),
        (b"new", b"to"),
    ]:
        total = sum(
            model.probability(context, word) for word in [*model.after[()], "unknown"]
        )
        assert total == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [1, 2])
def test_scores_match_reference_after_save_and_load(spark, tmp_path, order):
    KatzModel.fit(tokenize(create_documents_df(spark, TRAINING_ROWS)), order).save(
        spark, str(tmp_path)
    )
    assert_scores_match_reference(spark, KatzModel.load(spark, str(tmp_path)), order)


def test_trigrams_across_many_blocks_and_shards(spark, as_if_large):
    model = KatzModel.fit(tokenize(create_documents_df(spark, TRAINING_ROWS)), 3)
    assert model.tables["counts-3"].df.count() > 2
    assert_scores_match_reference(spark, model, 3)


def test_varint_codec_round_trip():
    counts = np.array([0, 1, 127, 128, 16_383, 16_384, 2**35, 5, 2**62])
    assert (
        VarintCodec().unpack(VarintCodec().pack(counts)[0]).tolist() == counts.tolist()
    )


def test_empty_tables(spark):
    empty_corpus = tokenize(create_documents_df(spark, []))
    model = KatzModel.fit(empty_corpus)
    assert model.score(empty_corpus).collect() == []
    (row,) = model.score(
        tokenize(create_documents_df(spark, [(1, "all unknown")]))
    ).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0)
