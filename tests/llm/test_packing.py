"""Test that sequence packing preserves token IDs exactly and adds little padding."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlens.llm import packing
from loanlens.llm.corpus import resolve_tokenizer_path
from loanlens.llm.encoding import TextEncoder
from loanlens.llm.jobs import PACKING_TOKENIZER
from loanlens.llm.packing import (
    SequencePacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def packed_lengths(
    packer: SequencePacker, lengths, last: bool = False
) -> list[list[int]]:
    pieces = (Piece(i, n, 0, bytes(4 * n)) for i, n in enumerate(lengths))
    return [
        [piece.length for piece in window.pieces]
        for window in packer.pack(pieces, last)
    ]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = resolve_tokenizer_path(request.param).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("Éß! \n\x1ć'sΣe1."), min_size=1, max_size=4))
def test_word_cache_preserves_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_of, encoder.encode(pa.array(texts)))) == expected


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = SequencePacker(capacity=10, open_windows=2, max_padding=10)
    assert packed_lengths(packer, [5, 7, 2, 6, 25]) == [[7, 2], [10], [10], [5, 5], [6]]
    assert packed_lengths(packer, [6, 6, 3]) == [[6, 3], [6]]
    assert packed_lengths(SequencePacker(10, 2, max_padding=0), [6, 7, 8]) == [
        [7, 3],
        [6],
        [5],
    ]


@pytest.mark.parametrize("open_windows", [1, 4, 32])
def test_at_most_one_window_exceeds_max_padding(open_windows):
    rng = random.Random(open_windows)
    lengths = [int(rng.lognormvariate(4, 1)) + 1 for _ in range(2000)]
    totals = sorted(
        map(
            sum,
            packed_lengths(SequencePacker(256, open_windows, 2), lengths, last=True),
        )
    )
    assert sum(totals) == sum(lengths) and totals[1] >= 254 and totals[-1] <= 256


def test_round_trip_with_multilevel_repacking(spark, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 2)
    rows = [(i, generate_text(i, 3 * i)) for i in range(60)] + EDGE_CASE_ROWS
    rows += [
        (100, generate_text(100, 20_000)),
        (101, "special<|endoftext|>strings <|startoftext|>"),
    ]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(
        create_documents_df(spark, rows, 5), path, 2, SequencePacker(128, 4, 1)
    )

    tokenizer = Tokenizer.from_file(str(path))
    sequences = defaultdict(list)
    actual = []
    for piece in pieces.orderBy("offset").collect():
        ids = ids_of(piece.ids)
        assert (
            piece.offset == len(sequences[piece.sequence_id])
            and piece.length == len(ids) > 0
        )
        sequences[piece.sequence_id] += ids
        actual += [
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        ]
    encoded = [
        (i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for i, t in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (i, len(x), *indexed_token)
        for i, x in encoded
        for indexed_token in enumerate(x)
    )
    totals = sorted(map(len, sequences.values()))
    assert totals[1] >= 127 and totals[-1] == 128
    for row in assemble_sequences(pieces, 128, pad_id=7).collect():
        tokens = sequences[row.sequence_id]
        assert ids_of(row.ids) == tokens + [7] * (128 - len(tokens)) * (
            len(tokens).bit_count() > 1
        )


def test_empty_input(spark):
    assert pack_documents(
        create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 2
    ).isEmpty()
