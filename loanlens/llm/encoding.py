"""Encode texts to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import os
import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanlens.llm.ragged import Words, to_object_array, utf8_bytes

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 500_000

# A plain word is a sequence of Latin letters with optional trailing punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_PROBE_TEXT = " It's 42,  Élan! Straße...\tSome\r\nwords, -- \x0b\x0c\N{COMBINING ACUTE ACCENT}more  "


class TextEncoder:
    """Encode text without special tokens, truncation or padding. Instantiated once per task.

    If a tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Caching
    these avoids tokenizer calls for about 90% of words. Most of the rest are plain words, whose
    pre-tokens are known in advance and are passed directly to the tokenizer's model. A probe text
    checks whether the tokenizer supports per-word encoding; if not, full texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self._spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in letters
        }
        self._known: dict[str, bytes] = {}
        self._by_word = b"".join(map(self._word_ids, _PROBE_TEXT.split())) == self._ids(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return list(map(self._ids, to_object_array(texts)))
        words, cache = Words.split(texts), self._known
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        encoded_vocab = [
            cache.get(word) or cache.setdefault(word, self._word_ids(word))
            for word in to_object_array(words.vocabulary)
        ]
        data, offsets = utf8_bytes(
            pa.array(encoded_vocab, pa.binary()).take(words.codes)
        )
        return [ids.tobytes() for ids in np.split(data, offsets[words.offsets[1:-1]])]

    def _word_ids(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._ids(word)
        pre_tokens = match[1].translate(self._spellings), match[2]
        return _pack_ids(
            [token.id for part in pre_tokens for token in self._model.tokenize(part)]
        )

    def _ids(self, text: str) -> bytes:
        return _pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(dict(pre_tokenizer.pre_tokenize_str(letter)))
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
