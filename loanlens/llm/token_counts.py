"""Exact token counts for a SentencePiece BPE model, using vectorised merges in rank order.

Each chunk of texts is split into pre-tokens, whose boundaries no model piece can cross. The
distinct pre-tokens are stored in one ragged array and merged as a batch. Only the number of
remaining symbols is kept, so token ids are never materialised. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from loanlens.llm.columns import sanitize_text
from loanlens.llm.merging import MergeTable, pair_keys
from loanlens.llm.ragged import (
    Words,
    to_object_array,
    lengths_to_offsets,
    row_sums,
    make_text_udf,
    utf8_bytes,
)

# SentencePiece encodes a space as this character.
SPACE_MARKER = "▁"

_UNKNOWN_ID = 0
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
_PROBE_TEXTS = (
    "Uncharacteristically,  tokenisers   disagree: 12,345!",
    " naïve\tcafé\r\n\U0001fae0<s>",
)


def count_tokens(
    docs: DataFrame, model_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens, and long texts are never truncated. Rows are counted
    independently, so duplicate rows and null ids need no special handling, and empty input gives
    empty output. Tied pairs merge left to right. An existing ``n_tokens`` column is replaced.
    """
    model = PieceModel.load(model_path)
    return docs.withColumn(
        "n_tokens", make_text_udf(model.count, "bigint")(sanitize_text(text_col))
    )


@dataclass(frozen=True)
class PieceModel:
    """An array-backed BPE model with byte fallback. Counting uses SentencePiece only to normalise."""

    normalizer: SentencePieceProcessor
    alphabet: pd.Index
    neighbours: pd.Index
    merges: MergeTable

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a ``.model`` file, raising ``ValueError`` if BPE merges cannot reproduce the model."""
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        }
        pieces = sorted(scores, key=len)
        piece_ids = {
            piece: piece_id for piece_id, piece in enumerate(pieces, _UNKNOWN_ID + 1)
        }
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        ranks = {
            score: i
            for i, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = {
            (piece_ids[piece[:split]], piece_ids[piece[split:]]): (
                ranks[scores[piece]],
                piece_ids[piece],
            )
            for piece in pieces
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        adjacent_pairs = {
            (piece_ids[a], piece_ids[b]) for piece in pieces for a, b in pairwise(piece)
        }
        model = cls(
            processor,
            pd.Index([ord(piece) for piece in pieces if len(piece) == 1]),
            pd.Index(pair_keys(*np.array(sorted(adjacent_pairs)).T)),
            MergeTable.of(merges),
        )
        expected = [len(processor.encode(probe)) for probe in _PROBE_TEXTS]
        if model.count(pa.array(_PROBE_TEXTS)).to_pylist() != expected:
            raise ValueError(f"{path} is not a BPE model with byte fallback")
        return model

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        normalised = [
            self.normalizer.normalize(text) for text in to_object_array(texts)
        ]
        words = _pre_tokenise(pa.array(normalised, pa.string()))
        return pa.array(words.totals(self._count_pre_tokens(words.vocabulary)))

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        joined = utf8_bytes(pre_tokens)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        offsets = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        symbols = (self.alphabet.get_indexer(code_points) + 1).astype(np.int32)

        # Characters that are not adjacent in any piece never merge. Splitting between them keeps
        # sequences short even in scripts that are written without spaces.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        sequence_offsets = np.flatnonzero(is_boundary)

        token_counts = np.zeros(len(symbols), np.int64)
        token_counts[sequence_offsets[:-1]] = self.merges.surviving(
            symbols, sequence_offsets
        )
        is_unknown = symbols == _UNKNOWN_ID
        token_counts[is_unknown] = 1 + np.searchsorted(
            _UTF8_LIMITS, code_points[is_unknown], side="right"
        )
        return row_sums(token_counts, offsets)


def _pre_tokenise(normalised: pa.Array) -> Words:
    """Split normalised texts before each run of space markers."""
    data, offsets = utf8_bytes(normalised)
    first, second, third = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(data == first)
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == second) & (data[marker_offsets + 2] == third)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + 3] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(word_offsets.astype(np.int32)),
        pa.py_buffer(data),
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )
