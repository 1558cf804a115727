"""Tests for line deduplication against a brute-force pairwise Jaccard similarity reference."""

import random
import re
from string import ascii_lowercase

import pytest

from loanlens.llm import linking
from loanlens.llm.line_dedup import LineMinHash, dedup_lines
from loanlens.llm.scratch import ScratchSpace
from loanlens.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_connected_components,
    create_documents_df,
    mutate_text,
    sort_rows,
    generate_text,
)
from tests.support import settings

WHITESPACE_CHARS = " \t\r\x0b\x0c"

# Synthetic pairs of a short and a long line with identical shingle sets.
REPETITIVE_PAIRS = [
    ("-" * 20, "-" * 80),
    ("=" * 20, "=" * 8000),
    ("click here " * 4, "click here " * 30),
    *(
        (f"{generate_text(i, 2)} " * 4, f"{generate_text(i, 2)} " * 30)
        for i in range(200, 220)
    ),
]


def make_shared_prefix_pair(
    seed: int, prefix_len: int, suffix_len: int, script: str
) -> tuple[str, str]:
    """Generate two lines with a shared ASCII prefix and suffixes of disjoint ``script`` letters."""
    rng = random.Random(seed)
    letters = [chr(ord(script) + i) for i in range(26)]
    prefix = "".join(rng.choices(ascii_lowercase, k=prefix_len))
    return tuple(
        prefix + "".join(rng.choices(letters[side::2], k=suffix_len)) for side in (0, 1)
    )


def build_corpus() -> list[tuple]:
    footer = generate_text(99, 30)
    cjk_text = "".join(chr(0x20000 + 7 * i % 311) for i in range(200))
    texts = [f"{generate_text(i, 40, 20)}\n\n{footer}" for i in range(15)]
    texts += [
        f"{mutate_text(footer, i, 1)}\n{mutate_text(footer, i, 12)}" for i in range(25)
    ]
    texts += [
        f"{generate_text(i, 1 + i % 7)} {generate_text(98, 60)} {generate_text(50 + i, 6)}"
        for i in range(30)
    ]
    texts += [f"  {footer.upper()}\r\n \nOK\nok\nOK!\n", cjk_text, f"{cjk_text[:-2]}x"]
    texts += [
        generate_text(70, 10_000),
        mutate_text(generate_text(70, 10_000), 1, 50),
        generate_text(70, 5_000),
        texts[0],
    ]
    texts += [line for pair in REPETITIVE_PAIRS for line in pair]
    texts += [
        line
        for i, script in enumerate("б漢😀" * 4)
        for line in make_shared_prefix_pair(i, 200, 20, script)
    ]
    return [(None, footer), *enumerate(texts), *EDGE_CASE_ROWS]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    line_keys, shingles = [], []
    for row in sorted_rows:
        for line_number, line in enumerate((row[1] or "").split("\n")):
            if line := line.strip(WHITESPACE_CHARS).lower():
                line_keys.append((row, line_number))
                shingles.append({line[i : i + 9] for i in range(max(len(line) - 8, 1))})

    def is_near_duplicate(a: set, b: set) -> bool:
        return (n_shared := len(a & b)) / (len(a) + len(b) - n_shared) >= 0.8

    duplicate_keys = {
        line_keys[i]
        for i, label in enumerate(
            find_connected_components(shingles, is_near_duplicate)
        )
        if label != i
    }
    results = []
    for row in rows:
        lines = list(enumerate((row[1] or "").split("\n")))
        text = row[1] and "\n".join(
            line for n, line in lines if (row, n) not in duplicate_keys
        )
        results.append(
            (row[0], text, [n for n, _ in lines if (row, n) in duplicate_keys])
        )
    return results


def count_shared_bands(spark, pairs: list[tuple[str, str]]) -> list[int]:
    rows = [
        (2 * i + side, 1, pair[side]) for i, pair in enumerate(pairs) for side in (0, 1)
    ]
    lines_df = create_local_df(spark, rows, "node bigint, copies bigint, item string")
    bands = {
        row.node: set(row.bands) for row in LineMinHash().signatures(lines_df).collect()
    }
    return [len(bands[2 * i] & bands[2 * i + 1]) for i in range(len(pairs))]


@pytest.mark.parametrize("large", [False, True])
def test_keeps_one_line_per_connected_component(spark, request, monkeypatch, large):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(linking, "OPEN_PAIRS_PER_MEMBER", 0)
    docs = create_documents_df(spark, build_corpus())
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == [*docs.columns, "removed_lines"]
    actual = deduped_df.select("doc_id", "text", "removed_lines").collect()
    assert sort_rows(actual) == sort_rows(brute_force_dedup(build_corpus()))


def test_lines_with_identical_shingles_share_all_bands(spark):
    assert set(count_shared_bands(spark, REPETITIVE_PAIRS)) == {LineMinHash().bands}


@pytest.mark.parametrize("script", "aб漢😀")
def test_similar_lines_are_lsh_candidates_in_any_script(spark, script):
    pairs = [make_shared_prefix_pair(seed, 200, 20, script) for seed in range(1000)]
    assert count_shared_bands(spark, pairs).count(0) <= 5


def test_false_negative_rate_is_low_at_threshold(spark):
    # Each pair shares 800 of its 1,000 shingles.
    pairs = [make_shared_prefix_pair(seed, 808, 100, "a") for seed in range(20_000)]
    assert count_shared_bands(spark, pairs).count(0) / len(pairs) <= 0.0025


def test_jaccard_returns_lower_bound_for_clear_near_duplicate(spark):
    # Synthetic lines that differ in the last letter of one word.
    lines = [
        f"{generate_text(1, 40)} abcdefghijk{suffix} {generate_text(2, 40)}"
        for suffix in "xy"
    ]
    a, b = ({line[i : i + 9] for i in range(len(line) - 8)} for line in lines)
    item_type = "struct<line: string, at_least: int>"
    pair_df = spark.createDataFrame(
        [((lines[0], len(a)), (lines[1], len(b)))], f"a {item_type}, b {item_type}"
    )
    (similarity,) = pair_df.select(LineMinHash().jaccard(pair_df.a, pair_df.b)).first()
    assert 0.8 <= similarity < len(a & b) / len(a | b)


def test_codegen_method_size_stays_below_limit(spark, monkeypatch, capsys):
    original_store = ScratchSpace.store
    original_max_fields = spark.conf.get("spark.sql.codegen.maxFields")

    def explain_and_store(self, name, df, **metrics):
        df.explain("codegen")
        return original_store(self, name, df, **metrics)

    monkeypatch.setattr(ScratchSpace, "store", explain_and_store)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = dedup_lines(
            create_documents_df(
                spark, list(enumerate(make_shared_prefix_pair(0, 200, 5, "a")))
            )
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 4000
    assert dict(deduped_df.select("doc_id", "removed_lines").collect()) == {
        0: [],
        1: [0],
    }
    assert spark.conf.get("spark.sql.codegen.maxFields") == original_max_fields


def test_empty_table(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
