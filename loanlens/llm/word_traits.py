"""Word shape and repetition statistics used by quality labelling functions and features."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm.ragged import (
    Words,
    argsort_keys,
    hash_strings,
    hash_windows,
    mix64,
    row_sums,
    offsets_to_row_indices,
    utf8_bytes,
)

# Non-letter ASCII character classes. Symbols are rare in prose, unlike punctuation and digits.
SYMBOLS = b"#*$%&|<>=+~^@_\\{}[]`"
PUNCTUATION = b".,;:!?'\"()-/"
DIGITS = b"0123456789"


class WordFeatures:
    """Features for a chunk of texts. Context-independent ones are indexed by vocabulary entry."""

    def __init__(self, texts: pa.Array):
        self.words = Words.split(texts)
        self.n_words = self.words.counts
        self.doc = offsets_to_row_indices(self.words.offsets)
        vocabulary = self.words.vocabulary
        self.keys = hash_strings(pc.utf8_lower(vocabulary))
        self.length = pc.utf8_length(vocabulary).to_numpy()
        self.symbols = self._count(SYMBOLS)
        self.punctuation = self._count(PUNCTUATION)
        self.digits = self._count(DIGITS)
        self.letters = self.length - self.symbols - self.punctuation - self.digits
        self.shouted = np.asarray(pc.utf8_is_upper(vocabulary)) & (self.letters > 1)
        self.capitalised = np.asarray(pc.utf8_is_title(vocabulary))

    def share(self, vocab_values: np.ndarray) -> np.ndarray:
        """Average a vocabulary-indexed feature over the words of each text."""
        return self.words.totals(vocab_values) / np.maximum(self.n_words, 1)

    def share_of_places(self, position_values: np.ndarray) -> np.ndarray:
        """Average a position-indexed feature over the words of each text."""
        return row_sums(position_values, self.words.offsets) / np.maximum(
            self.n_words, 1
        )

    @cached_property
    def word_gaps(self) -> np.ndarray:
        """The distance from each word to its previous occurrence in the same text, or 0 if none."""
        return self._gaps(1)

    @cached_property
    def phrase_gaps(self) -> np.ndarray:
        """Like :attr:`word_gaps`, for the trigram starting at each word position."""
        return self._gaps(3)

    def _gaps(self, width: int) -> np.ndarray:
        keys = hash_windows(self.keys[self.words.codes], width)
        positions = np.flatnonzero(self.doc[: len(keys)] == self.doc[width - 1 :])
        keys = keys[positions] + mix64(self.doc[positions].view(np.uint64))
        order = argsort_keys(keys)
        keys, positions = keys[order], positions[order]
        gaps = np.zeros(len(self.doc), np.int64)
        gaps[positions[1:]] = np.where(keys[1:] == keys[:-1], np.diff(positions), 0)
        return gaps

    def _count(self, characters: bytes) -> np.ndarray:
        data, offsets = utf8_bytes(self.words.vocabulary)
        byte_mask = np.zeros(256, bool)
        byte_mask[list(characters)] = True
        return row_sums(byte_mask[data], offsets)
