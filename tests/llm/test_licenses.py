"""Tests for licence matching (vs. dense cosine similarity) and inheritance in a synthetic tree."""

import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlens.llm.license_templates import FULL_TEXTS, TEMPLATES
from loanlens.llm.licenses import scan_licenses
from loanlens.runtime import create_local_df
from tests.llm.corpora import sort_rows, generate_text

FILES_SCHEMA = "doc_id bigint, path string, text string"
MIT_LINE = "Released under the MIT License."


def make_license_header(license_id: str) -> str:
    notice = " ".join(
        next(text for spdx, text in TEMPLATES if spdx == license_id).split()
    )
    lines = [
        "Copyright 2001 Nobody Ltd.",
        "All rights reserved.",
        "",
        *textwrap.wrap(notice, 70),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nprint('hello')\n"


# Path, text, and the expected licence, origin and directory the licence is inherited from.
FILE_TREE_CASES = [
    ("a/LICENSE", make_license_header("MIT"), "MIT", "license_file", None),
    ("a/COPYING.txt", "All rights reserved.", TEMPLATES[-1][0], "license_file", None),
    ("a/main.py", "print(1)", "MIT", "inherited", "a"),
    ("a/b/c/d/deep.py", None, "MIT", "inherited", "a"),
    ("/a//./odd.py", "", "MIT", "inherited", "a"),
    ("a/b/LICENSE", "See the web site.", "MIT", "inherited", "a"),
    ("a/b/own.py", make_license_header("Apache-2.0"), "Apache-2.0", "notice", None),
    ("a/b/license.py", make_license_header("GPL-2.0"), "GPL-2.0", "notice", None),
    (
        "a/vendor/Licence.md",
        make_license_header("BSD-3-Clause"),
        "BSD-3-Clause",
        "license_file",
        None,
    ),
    ("a/vendor/x/y.c", "int y;", "BSD-3-Clause", "inherited", "a/vendor"),
    ("a/vendored/y.c", "int y;", "MIT", "inherited", "a"),
    ("b/two.c", make_license_header("BSD-2-Clause"), "BSD-2-Clause", "notice", None),
    ("b/three.c", make_license_header("LGPL-3.0"), "LGPL-3.0", "notice", None),
    (
        "b/tag.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
        "MPL-2.0",
        "notice",
        None,
    ),
    (
        "b/long.txt",
        f"{generate_text(1, 20_000, 30)}\n{MIT_LINE}",
        "MIT",
        "notice",
        None,
    ),
    (
        "b/story.txt",
        "She lost her driving licence under the bridge.",
        None,
        "none",
        None,
    ),
    ("b/other.txt", "Licensed under the Frobnitz License.", None, "none", None),
    (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "notice", None),
    (None, None, None, "none", None),
    (None, None, None, "none", None),
]


def dense_cosine(passage: str, template: str) -> float:
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))
    idf = {
        term: 1 + math.log((1 + len(TEMPLATES)) / (1 + n))
        for term, n in doc_freq.items()
    }
    a, b = (
        {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        for text in (passage, template)
    )
    return (
        sum(a[t] * b.get(t, 0) for t in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def test_resolves_license_from_notice_or_nearest_license_file(spark):
    files_df = create_local_df(
        spark, [(None, path, text) for path, text, *_ in FILE_TREE_CASES], FILES_SCHEMA
    )
    actual = scan_licenses(
        files_df.withColumns({"license": F.lit(1), "home": F.lit(2)})
    ).collect()
    assert sort_rows(
        (r.path, r.license, r.origin, r.directory) for r in actual
    ) == sort_rows((path, *expected) for path, _, *expected in FILE_TREE_CASES)
    (cosine,) = (row.cosine for row in actual if row.path == "b/long.txt")
    assert cosine == pytest.approx(
        max(dense_cosine(MIT_LINE, text) for _, text in TEMPLATES)
    )


def test_full_license_texts_are_identified_and_inherited(spark):
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= dict(
        FULL_TEXTS
    ).keys()
    cases = []
    for license_id, text in FULL_TEXTS:
        # Simulate typical project edits: rewrap, drop the appendix and add a dummy copyright line.
        terms = textwrap.fill(text.split("END OF TERMS AND CONDITIONS")[0], 60)
        cases += [
            (f"{license_id}/COPYING", text, license_id, "license_file"),
            (f"{license_id}/src/main.c", "int x;", license_id, "inherited"),
            (
                f"edited/{license_id}/LICENSE",
                f"Copyright 2001 Nobody\n{terms}",
                license_id,
                "license_file",
            ),
            (f"texts/{license_id}.txt", text, license_id, "notice"),
        ]
    result_df = scan_licenses(
        create_local_df(spark, [(None, *case[:2]) for case in cases], FILES_SCHEMA)
    )
    assert {row.path: [row.license, row.origin] for row in result_df.collect()} == {
        path: expected for path, _, *expected in cases
    }


def test_detects_wrapped_headers_in_long_text(spark):
    # Synthetic filler: no licence keywords, one on each line, and one long line with a keyword.
    filler = generate_text(3, 6_000, 12)
    bodies = (
        filler,
        filler.replace("\n", " permit\n"),
        f"Permit {generate_text(4, 6_000)}",
    )
    license_ids = (
        "MIT",
        "GPL-2.0",
        "LGPL-2.1",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MPL-2.0",
    )
    rows = [
        (
            i,
            license_id,
            f"{body}\n{make_license_header(license_id)}{body}".replace("\n\n", "\n"),
        )
        for license_id in license_ids
        for i, body in enumerate(bodies)
    ]
    result_df = scan_licenses(create_local_df(spark, rows, FILES_SCHEMA)).select(
        "doc_id", "path", "license"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (i, license_id, license_id) for i, license_id, _ in rows
    )


def test_large_tree_inherits_root_license(spark, as_if_large):
    rows = [
        (0, "LICENSE", MIT_LINE),
        *((i, f"{i % 7}/{i % 50}/{i}.c", "") for i in range(1, 900)),
    ]
    result_df = scan_licenses(create_local_df(spark, rows, FILES_SCHEMA))
    assert result_df.filter("license = 'MIT' AND directory = ''").count() == 899


def test_empty_table(spark):
    assert scan_licenses(create_local_df(spark, [], FILES_SCHEMA)).collect() == []
