"""Detect and redact personally identifiable information (PII) using only Spark SQL functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower each span's score. All work is row-local, so there is no shuffle.

The patterns use possessive quantifiers and lookbehinds. These do not change what they match, but
keep matching time linear and stack depth constant on very long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.columns import let, exclusive_scan, sanitize_text, expand_struct

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "version",
    "checksum",
)

_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "teléfono",
)
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _fold_digits(digits: Column, merge: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(
        F.split(digits, ""), F.lit(0), lambda acc, d: merge(acc, d.cast("int"))
    )


def passes_luhn(digits: Column) -> Column:
    """Validate a card number's Luhn checksum (every second digit doubled, digit sum mod 10)."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(
            i % 2 == 1, F.translate(d, "0123456789", "0246813579")
        ).otherwise(d),
    )
    return _fold_digits(F.array_join(terms, ""), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN: rotated left by four, with letters as 10 to 35, it must equal 1 mod 97."""
    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    digits = F.array_join(
        F.transform(F.split(rotated, ""), lambda c: F.conv(c, 36, 10)), ""
    )
    return (
        _fold_digits(digits, lambda remainder, digit: (remainder * 10 + digit) % 97)
        == 1
    )


def passes_routing_check(digits: Column) -> Column:
    """Validate a US ABA routing number: digits weighted 3, 7, 1 must sum to a multiple of 10."""
    weighted = (
        F.substring(digits, i + 1, 1).cast("int") * (3, 7, 1)[i % 3] for i in range(9)
    )
    return sum(weighted) % 10 == 0


def _make_card_validator(
    min_digits: int, max_digits: int, issuer_pattern: str = ""
) -> Callable[[Column], Column]:
    def validate(digits: Column) -> Column:
        has_valid_format = F.length(digits).between(
            min_digits, max_digits
        ) & digits.rlike(f"^(?:{issuer_pattern})")
        return F.when(has_valid_format, passes_luhn(digits)).otherwise(False)

    return lambda match: let(_extract_digits(match), validate)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one type of PII.

    ``hint`` is a cheap prefilter regex that must match every text that ``pattern`` matches.
    ``score`` is the base score of a validated span, before context adjustments.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: Sequence[str]


# These meet the default threshold regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        ("email", "mail", "contact", "write", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        0.75,
        ("ip", "address", "host", "server", "client", "login"),
    ),
    Recognizer(
        "card", "[0-9]", _DIGIT_RUN, _make_card_validator(16, 19), 0.8, _CARD_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
        0.75,
        _PHONE_WORDS,
    ),
)

# These need a positive context word nearby, or at least no negative one.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "card",
        "[0-9]",
        _DIGIT_RUN,
        _make_card_validator(13, 15, "3[04678]|4"),
        0.4,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        "[0-9]{4}",
        r"(?<![0-9+-])(?<![0-9][ .])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"(?![0-9])",
        lambda match: F.lit(True),
        0.4,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
        r"| [A-Z0-9]{4}(?: (?![A-Z]+\b)[A-Z0-9]{1,4}\b){2,7})\b",
        passes_mod_97,
        0.65,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "routing",
        "[0-9]{9}",
        r"(?<![\w.+-])[0-9]{9}(?![\w-])",
        passes_routing_check,
        0.3,
        ("routing", "aba", "bank", "wire"),
    ),
    Recognizer(
        "ssn",
        "-[0-9]{2}-",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "secret",
        "[0-9]",
        r"(?<![\w-])[\w-]{20,}+(?![@])",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        0.3,
        ("token", "secret", "key", "apikey", "password", "bearer", "credential"),
    ),
)


def detect_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = HIGH_CONFIDENCE_RECOGNIZERS
    + CONTEXTUAL_RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column of detected PII and a ``redacted`` column with that PII masked.

    A span has ``kind``, ``start``, ``end`` (zero-based code points, end exclusive), ``score`` and
    ``recognizer``, an index into ``recognizers``. The matches of one recognizer are leftmost and
    do not overlap; a match that fails validation is not retried as a shorter match. Spans are
    ordered by start, then end, then recognizer. Spans from different recognizers may overlap.

    A null or empty text has no spans and an empty ``redacted``. Texts of any length are searched
    in full. Rows are processed independently, so duplicate rows and nulls in other columns need no
    special handling, and empty input produces an empty result. Existing ``spans`` and ``redacted``
    columns are overwritten.
    """

    def detect_spans(text: Column) -> Column:
        candidates = F.concat(
            *(
                _find_spans(text, recognizer, i)
                for i, recognizer in enumerate(recognizers)
            )
        )
        return F.sort_array(
            F.filter(candidates, lambda span: span["score"] >= threshold)
        )

    with_spans = expand_struct(
        docs, F.struct(let(sanitize_text(text_col), detect_spans).alias("spans"))
    )
    return with_spans.withColumn(
        "redacted", redact(sanitize_text(text_col), F.col("spans"))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, ordered by start, with ``<KIND>``. Overlapping spans share the first mask."""

    def build_redacted_text(parts: Column) -> Column:
        chars = parts["chars"]
        masked_until = parts["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(
                    F.sequence(start, end), lambda i: F.when(i < end, F.get(chars, i))
                ),
                "",
            )

        def mask_span(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            prefix = slice_text(masked_until[i], span["start"])
            return F.when(span["start"] >= masked_until[i], F.concat(prefix, mask))

        suffix = slice_text(F.array_max(spans["end"]), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    parts = F.struct(
        F.split(text, "").alias("chars"),
        exclusive_scan(spans["end"], F.greatest).alias("covered"),
    )
    return F.when(F.size(spans) > 0, let(parts, build_redacted_text)).otherwise(text)


def _find_spans(text: Column, recognizer: Recognizer, recognizer_index: int) -> Column:
    """Return the validated spans for one recognizer.

    Spark does not report match positions, so they are computed from the cumulative lengths of the
    matches and the gaps between them.
    """

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(match: Column, i: Column, gap_offsets: Column) -> Column:
            start = gap_offsets[i] + F.length(gaps[i])
            return F.struct(
                start.alias("start"),
                (start + F.length(match)).alias("end"),
                F.lit(recognizer_index).alias("recognizer"),
                F.lit(recognizer.kind).alias("kind"),
                _score_context(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            exclusive_scan(segment_lengths, add),
            lambda gap_offsets: F.transform(
                matches,
                lambda match, i: F.when(
                    recognizer.confirm(match), build_span(match, i, gap_offsets)
                ),
            ),
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("matches"),
        F.split(text, recognizer.pattern).alias("gaps"),
    )
    spans = F.when(
        text.rlike(recognizer.hint), F.array_compact(let(parts, locate_matches))
    )
    return spans.otherwise(F.array())


def _score_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Score a span using nearby context words, stopping at adjacent matches of the same pattern."""
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    adjustment = CONTEXT_BONUS * contains_any(recognizer.context)
    adjustment -= CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 6)
