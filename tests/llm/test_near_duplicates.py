"""Test near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from loanlens.llm.near_duplicates import (
    WeightedMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_connected_components,
    create_documents_df,
    mutate_text,
    sort_rows,
    generate_text,
)


def build_corpus() -> list[tuple]:
    texts = [generate_text(i, 200) for i in range(12)]
    texts += [mutate_text(texts[i], i, 1 + i % 8) for i in range(12)]
    texts += [texts[0]] * 30 + [texts[1].upper().replace(" ", "  "), "ONE"]
    texts += [f"{generate_text(50, 150)} {generate_text(60 + i, 25)}" for i in range(8)]
    texts += [
        generate_text(70, 20_000),
        mutate_text(generate_text(70, 20_000), 1, 100),
        generate_text(70, 10_000),
    ]
    texts += ["la " * 100, "la " * 110, "la " * 300, generate_text(80, 200)]
    for step in range(5):
        texts.append(mutate_text(texts[-1], step, 3))
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    def count_shingles(text: str) -> Counter:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    shingles_by_text = {text or "": count_shingles(text or "") for _, text in rows}
    doc_freq = Counter(
        shingle for counts in shingles_by_text.values() for shingle in counts
    )
    idf = {
        s: 1 + math.log((1 + len(shingles_by_text)) / (1 + n))
        for s, n in doc_freq.items()
    }

    def sum_weights(counts: Counter) -> float:
        return sum(n * math.sqrt(idf[shingle]) for shingle, n in counts.items())

    def is_similar(a: Counter, b: Counter) -> bool:
        return not a.keys().isdisjoint(b.keys()) and sum_weights(
            a & b
        ) >= 0.8 * sum_weights(a | b)

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    labels = find_connected_components(
        [shingles_by_text[text or ""] for _, text in rows], is_similar
    )
    return [
        (row[0], rows[label][0], labels.count(label), row == rows[label])
        for row, label in zip(rows, labels)
    ]


@pytest.mark.parametrize("size", [3, 40, 2000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    minhash = WeightedMinHash()
    a, b = rng.uniform(1, 12, (2, size))
    matches = []
    for _ in range(30):
        keys = rng.integers(0, 2**64, size, np.uint64)
        matches.append(minhash.sample(keys, a) == minhash.sample(keys[1:], b[1:]))
    b[0] = 0
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert np.mean(matches) == pytest.approx(expected, abs=0.03)


def test_clusters_match_brute_force_across_blocks_and_shards(spark, as_if_large):
    actual = cluster_near_duplicates(
        create_documents_df(spark, build_corpus())
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(build_corpus()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = create_documents_df(spark, build_corpus())
    deduplicated = drop_near_duplicates(docs)
    expected = {(row[1],) for row in brute_force_clusters(build_corpus())}
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(expected)


def test_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
