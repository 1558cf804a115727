"""Convert texts to templates with typed placeholders for numbers, names, units and pronouns."""

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm.ragged import (
    Words,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


class TokenKind(IntEnum):
    """The type of a token. Every kind except ``WORD`` is a template slot whose value may vary."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


# Spelled-out numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen half twice""".split()
)

# Units of length, mass, volume, time, speed, temperature, proportion and currency.
UNITS = (
    """mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots degree degrees celsius fahrenheit percent %
    cent cents dollar dollars euro euros yen rupee rupees $ € £ ¥""".split()
)

# Pronouns, which change along with the names they refer to.
PRONOUNS = "he she him her his hers himself herself".split()

# Words that are capitalised because they start a sentence, not because they are names.
SENTENCE_STARTERS = (
    """a an the this that these those there it its we you they each every all some no
    how what when where which who why if is are was were do does did can will would
    in on at by for from with of to after before and or but so then now as
    find calculate compute solve suppose assume given let determine""".split()
)

_TOKEN_PATTERN = r"\pN+(?:[.,:/]\pN+)*|[\pL\pM]+|[%\p{Sc}]"
_EDGE_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class Templates:
    """Tokenised texts with punctuation removed. ``codes`` index into ``kinds`` and ``values``.

    Each value is the hash of a lowercased token.
    """

    kinds: np.ndarray
    values: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        """Canonicalise texts, processing each distinct word only once."""
        words = Words.split(texts)
        tokens = Words.split(_tokenise_words(words.vocabulary))
        tokens_per_word = tokens.counts[words.codes]
        lowercased = pc.utf8_lower(tokens.vocabulary)
        return cls(
            _classify_tokens(tokens.vocabulary, lowercased),
            hash_strings(lowercased),
            tokens.codes[concat_ranges(tokens.offsets[words.codes], tokens_per_word)],
            lengths_to_offsets(tokens_per_word)[words.offsets],
        )

    def literal(self) -> np.ndarray:
        """Return a case-insensitive hash of each token."""
        return self.values[self.codes]

    def canonical(self) -> np.ndarray:
        """Return a hash of each token, with all slots of the same kind sharing one hash."""
        placeholders = mix64(self.kinds.astype(np.uint64))
        return np.where(self.kinds == TokenKind.WORD, self.values, placeholders)[
            self.codes
        ]


def _tokenise_words(words: pa.Array) -> pa.Array:
    """Rewrite each word as space-separated tokens, e.g. ``($5.20)`` becomes ``$ 5.20``."""
    trimmed = pc.ascii_trim(words, _EDGE_PUNCTUATION)
    needs_split = pc.invert(pc.utf8_is_alpha(trimmed))
    tokenised = pc.replace_substring_regex(
        trimmed.filter(needs_split), f"({_TOKEN_PATTERN})|.", r"\1 "
    )
    return pc.replace_with_mask(trimmed, needs_split, tokenised)


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(words)))

    is_numeric = np.asarray(pc.utf8_is_numeric(pc.utf8_slice_codeunits(tokens, 0, 1)))
    is_capitalised = np.asarray(pc.utf8_is_title(tokens)) & (
        np.asarray(pc.utf8_length(tokens)) > 1
    )
    masks = {
        TokenKind.NUMBER: is_numeric | is_in(NUMBER_WORDS),
        TokenKind.UNIT: is_in(UNITS),
        TokenKind.PRONOUN: is_in(PRONOUNS),
        TokenKind.NAME: is_capitalised & ~is_in(SENTENCE_STARTERS),
    }
    return np.select(
        list(masks.values()), list(map(int, masks)), int(TokenKind.WORD)
    ).astype(np.int8)
