"""Tests for verbatim and re-parameterised benchmark contamination, using synthetic questions."""

import pytest

from loanlens.llm.decontamination import drop_contaminated, flag_contamination
from loanlens.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {5} to the lake and {1} walks {3} {5} to the same lake. If {4} then turns back "
    "after resting, how many {6} more than {7} has {8} walked in the end?"
)


def make_question(name_a, name_b, distance_a, distance_b, unit, pronoun="she") -> str:
    return QUESTION_TEMPLATE.format(
        name_a, name_b, distance_a, distance_b, name_a, unit, unit, name_b, pronoun
    )


ORIGINAL_QUESTION = make_question("Mara", "Tobin", 12, 7, "km")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, generate_text(2, 60)),
    (3, "Which metal melts at 30 degrees?"),
    (4, "Yes"),
    (5, None),
    (6, "3 1 4 1 5 9 2 6 5 3"),
    (None, generate_text(7, 20)),
]
CONTAMINATED_TEXTS = {
    ORIGINAL_QUESTION: 1,
    ORIGINAL_QUESTION.upper().replace(" ", "\n ").replace(",", ""): 1,
    make_question("Oskar", "Wendeline", "1,500.5", "nine", "miles", "he"): 1,
    make_question("Tobin", "Mara", 7, 12, "km").replace(" km", "km", 2): 1,
    " ".join(generate_text(2, 60).split()[20:40]): 2,
    "Which metal melts at 86 fahrenheit?": 3,
    "3, 1, 4, 1, 5, 9, 2, 6, 5, 3": 6,
    generate_text(7, 20): None,
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format(
        "Ada", "Bram", 3, 4, "Cleo", "miles", "liters", "Dov", "he"
    ),
    " ".join(generate_text(2, 60).split()[20:29]),
    "Yes",
    "2 7 1 7 8 0 3 4 8 2",
    "Which metal melts at room temperature?",
]


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.fixture(scope="module")
def docs(spark):
    passages = enumerate([*CONTAMINATED_TEXTS, *CLEAN_TEXTS])
    texts = [
        f"{generate_text(100 + i, 50)} {passage} {generate_text(200 + i, 50)}"
        for i, passage in passages
    ]
    texts[0] = f"{generate_text(300, 30_000)} {ORIGINAL_QUESTION}"
    texts += ["Which metal melts", "at 30 degrees?"]
    return create_documents_df(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], 1
    ).sortWithinPartitions("doc_id")


@pytest.mark.parametrize("block_bytes", [10**6, 250])
def test_flags_only_contaminated_documents(docs, benchmark_items, block_bytes):
    rows = flag_contamination(docs, benchmark_items, block_bytes=block_bytes).collect()
    flagged = {row.doc_id: row for row in rows if row.contaminated}
    assert len(rows) == docs.count()
    assert {i: row.item_id for i, row in flagged.items()} == dict(
        enumerate(CONTAMINATED_TEXTS.values())
    )
    assert [(flagged[i].coverage, flagged[i].changed_slots) for i in range(4)] == [
        (1, 0),
        (1, 0),
        (1, 10),
        (1, 6),
    ]


def test_large_benchmark_is_joined_without_collecting(
    docs, benchmark_items, request, monkeypatch
):
    indexed_df = flag_contamination(docs, benchmark_items)
    expected = sort_rows(indexed_df.collect())
    original_to_arrow = type(docs).toArrow

    def guarded_to_arrow(df):
        assert "text" not in df.columns
        return original_to_arrow(df)

    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(type(docs), "toArrow", guarded_to_arrow)
    joined_df = flag_contamination(docs, benchmark_items, block_bytes=250)
    assert joined_df.dtypes == indexed_df.dtypes
    assert sort_rows(joined_df.collect()) == expected


def test_drop_contaminated_preserves_columns(docs, benchmark_items):
    cleaned_df = drop_contaminated(
        docs.withColumn("contaminated", docs.id), benchmark_items
    )
    assert cleaned_df.columns == [*docs.columns, "contaminated"]
    assert cleaned_df.filter("contaminated = 'extra'").count() == docs.count() - len(
        CONTAMINATED_TEXTS
    )


def test_empty_tables(spark, docs, benchmark_items):
    assert drop_contaminated(docs, benchmark_items.limit(0)).count() == docs.count()
    assert (
        flag_contamination(create_documents_df(spark, []), benchmark_items).collect()
        == []
    )
