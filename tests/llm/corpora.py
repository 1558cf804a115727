"""Small test corpora. All texts are synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.runtime import create_local_df

_SYLLABLES = "ka lo mi ne su ta vo ré ding por".split()
_COMMON_WORDS = "the of to and in is it".split()
_RARE_WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "doc",
    "node",
    "root",
    "row",
    "words",
    "spans",
    "kept",
    "n_tokens",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (None, "a row without an id, but with words of its own"),
    (9004, "Ünïcödé 漢字 \U0001f600 non breaking \x00 ΟΔΟΣ İstanbul"),
    (9005, "this row is there twice"),
    (9005, "this row is there twice"),
    (9006, "one"),
]


def generate_text(seed: int, n_words: int, words_per_line: int = 10**9) -> str:
    rng = random.Random(seed)
    words = []
    at_sentence_start = True
    for i in range(1, n_words + 1):
        word = rng.choice(_COMMON_WORDS if rng.random() < 0.3 else _RARE_WORDS)
        word = word.capitalize() if at_sentence_start else word
        at_sentence_start = rng.random() < 0.1
        words.append(
            word + "." * at_sentence_start + ("\n" if i % words_per_line == 0 else " ")
        )
    return "".join(words).strip()


def mutate_text(text: str, seed: int, n_replacements: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = rng.choice(_RARE_WORDS)
    return " ".join(words)


def create_documents_df(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(items: list, has_edge) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in product(range(len(items)), repeat=2):
        if i < j and labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
