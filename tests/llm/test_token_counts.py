"""Test token counts against the SentencePiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loanlens.llm.corpus import resolve_tokenizer_path
from loanlens.llm.jobs import COUNTING_MODEL
from loanlens.llm.merging import MergeTable
from loanlens.llm.token_counts import PieceModel, count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

EDGE_CASE_TEXTS = [
    "<s> </s> <unk> <0x41>",
    "▁ literal ▁▁marks▁",
    "a" * 5000,
    " " * 3001,
    "".join(random.Random(0).choices("etaoinshr", k=20_000)),
    "漢字かなカナ한글" * 500,
    *(f"x{' ' * n}y{' ' * n}" for n in range(40)),
    generate_text(1, 30_000, 50),
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(COUNTING_MODEL))
    )


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(resolve_tokenizer_path(COUNTING_MODEL))


def test_counts_match_sentencepiece_on_edge_cases(spark, library):
    docs = create_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS])
    counts_df = count_tokens(docs, resolve_tokenizer_path(COUNTING_MODEL))
    rows = counts_df.collect()
    assert counts_df.columns == docs.columns and len(rows) == len(
        EDGE_CASE_TEXTS
    ) + len(EDGE_CASE_ROWS)
    assert [row.n_tokens for row in rows] == [
        len(library.encode(row.text or "")) for row in rows
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text(" ▁\r\n=-*.ain", max_size=300), min_size=1, max_size=5)
)
def test_counts_match_sentencepiece_on_arbitrary_text(model, library, texts):
    assert model.count(pa.array(texts)).to_pylist() == list(
        map(len, library.encode(texts))
    )


def test_merges_lowest_rank_leftmost_pair_first_per_sequence():
    merge_table = MergeTable.of(
        {(1, 1): (1, 3), (1, 2): (0, 4), (3, 1): (2, 5), (3, 2): (3, 6)}
    )
    symbols = np.array([1, 1, 1, 1, 1, 2, 2], np.int32)
    assert merge_table.surviving(symbols, np.array([0, 3, 6, 7])).tolist() == [1, 2, 1]


def test_empty_input(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path(COUNTING_MODEL)
        ).collect()
        == []
    )
