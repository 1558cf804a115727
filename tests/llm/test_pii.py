"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest

from loanlens.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, detect_pii
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


def digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def is_luhn_valid(values: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(values[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(digits(m)) <= 19 and is_luhn_valid(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}

REDACTION_CASES = [
    ("\U0001f600é mail a.b@example.org.", "\U0001f600é mail <EMAIL>."),
    ("a@b.c_d@e.f", "<EMAIL><EMAIL>"),
    ("4111 1111 1111 1111 but 4111 1111 1111 1112", "<CARD> but 4111 1111 1111 1112"),
    ("order 4111111111111111", "order <CARD>"),
    ("192.0.2.001 and 192.0.2.256", "<IP> and 192.0.2.256"),
    ("Amex 378282246310005", "Amex <CARD>"),
    ("just 378282246310005", "just 378282246310005"),
    ("GB82 WEST 1234 5698 7654 32 OK", "<IBAN> OK"),
    (
        "DE89370400440532013000, DE88370400440532013000",
        "<IBAN>, DE88370400440532013000",
    ),
    ("serial DE89370400440532013000", "serial DE89370400440532013000"),
    ("Call +1 (202) 555-0142", "Call <PHONE>"),
    ("(202) 555-0142 is my phone", "<PHONE> is my phone"),
    ("part 202-555-0142", "part 202-555-0142"),
    ("SSN 123-45-6789, SSN 666-45-6789", "SSN <SSN>, SSN 666-45-6789"),
    ("routing 123456780 routing 123456789", "routing <ROUTING> routing 123456789"),
    ('token = "made0up0for0this0test0only"', 'token = "<SECRET>"'),
    ("key abcde4111111111111111fgh end", "key <SECRET> end"),
]


def test_high_confidence_spans_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [
        *"@.. -+()_é\U0001f600\n",
        "a",
        "b.c",
        "1",
        "25",
        "300",
        "1.2",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 400))) for _ in range(300)]
    texts.append("x 10.0.0.1 é u@example.org +44 20 7946 0000 " * 700)
    rows = detect_pii(
        create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        expected = [
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]
        spans = [
            (s.start, s.end, s.kind)
            for s in row.spans
            if s.recognizer < len(HIGH_CONFIDENCE_RECOGNIZERS)
        ]
        assert sorted(spans) == sorted(expected) and row["a.b"] == "extra"


def test_redaction_depends_on_checksums_and_context(spark):
    docs = create_documents_df(spark, enumerate(text for text, _ in REDACTION_CASES))
    rows = detect_pii(docs).orderBy("doc_id").collect()
    assert [(row.text, row.redacted) for row in rows] == REDACTION_CASES
    scores = [[span.score for span in rows[i].spans] for i in (2, 3, 5, 10)]
    assert scores == [[0.8], [0.6], [0.75], [1.0]]


@pytest.mark.parametrize("unit", ["7", "1 ", "a", "b."])
def test_long_repetitive_input_does_not_overflow_or_hang(spark, unit):
    text = f"{unit * 200_000} @ 1.2 u@example.org"
    (row,) = detect_pii(create_documents_df(spark, [(1, text)], 1)).collect()
    assert row.redacted == text.replace("u@example.org", "<EMAIL>")


def test_empty_input(spark):
    assert detect_pii(create_documents_df(spark, [])).collect() == []
