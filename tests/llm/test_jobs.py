"""End-to-end tests for the corpus jobs on the stored documents."""

import hashlib
import zlib

import duckdb
import pytest

from loanlens.llm import jobs, jobs_sql
from tests.books import read_pandas_table
from tests.support import Runs, assert_same_rows


@pytest.fixture(scope="module")
def corpus_runs(spark, regular_book, tmp_path_factory) -> Runs:
    return Runs(spark, regular_book, tmp_path_factory.mktemp("runs"))


@pytest.fixture(scope="module")
def docs(regular_book):
    return read_pandas_table(regular_book, "documents")


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.rule_verdicts, jobs_sql.TEXT_MEASURES),
        (jobs.language_model_scores, jobs_sql.ADD_ONE_UNIGRAM_SCORES),
    ],
    ids=["measures", "unigrams"],
)
def test_job_matches_reference_sql(corpus_runs, docs, job, statement):
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(statement).df()
    assert_same_rows(corpus_runs.rows(job)[expected.columns], expected)


def test_rules_keep_high_quality_and_reject_low_quality_documents(
    corpus_runs, regular_book
):
    verdicts = corpus_runs.rows(jobs.rule_verdicts).merge(
        read_pandas_table(regular_book, "labels")
    )
    pass_rates = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.05


def test_backoff_outperforms_add_one_on_held_out_documents(corpus_runs):
    held_out = corpus_runs.rows(jobs.language_model_scores).query("held_out")
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_pii_digest_covers_high_confidence_spans(corpus_runs):
    report = corpus_runs.rows(jobs.personal_data_report)
    assert report.filter(like="n_").sum().min() > 0
    for row in report.itertuples():
        high_confidence_spans = row.spans.split(",")[
            : row.n_email + row.n_ip + row.n_card + row.n_phone
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(high_confidence_spans).encode()).hexdigest()
        )


def test_exact_duplicates_share_class_and_lines_are_deduplicated(corpus_runs, docs):
    classes = corpus_runs.rows(jobs.duplicate_classes).merge(docs)
    assert classes.groupby("text").class_id.nunique().max() == 1
    assert classes.kept.sum() == classes.class_id.nunique() < docs.text.nunique()
    lines = (
        corpus_runs.rows(jobs.texts_without_repeated_lines)
        .text.str.split("\n")
        .explode()
    )
    assert lines[lines != ""].is_unique


def test_flags_only_documents_containing_benchmark_items(
    corpus_runs, docs, regular_book
):
    items = read_pandas_table(regular_book, "benchmark").text
    report = corpus_runs.rows(jobs.contamination_report).merge(docs)
    contains_item = [any(item in text for item in items) for text in report.text]
    assert report.contaminated.tolist() == contains_item and any(contains_item)


def test_packing_covers_all_documents_with_little_padding(corpus_runs, docs):
    chunks = corpus_runs.rows(jobs.packed_pieces)
    doc_lengths = chunks.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert len(doc_lengths) == len(docs) and doc_lengths.length.equals(
        doc_lengths.doc_tokens
    )
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() == jobs.CONTEXT_TOKENS
        and sequence_lengths.mean() > 0.99 * jobs.CONTEXT_TOKENS
    )
