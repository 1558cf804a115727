"""Jobs that run each corpus operator on the full ``documents`` table and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import katz, pii
from loanlens.llm.columns import sanitize_text
from loanlens.llm.corpus import (
    read_benchmark,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from loanlens.llm.decontamination import flag_contamination
from loanlens.llm.line_dedup import dedup_lines
from loanlens.llm.near_duplicates import cluster_near_duplicates
from loanlens.llm.packing import SequencePacker, pack_documents
from loanlens.llm.quality_classifier import QualityClassifier
from loanlens.llm.quality_rules import apply_quality_rules
from loanlens.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = read_documents(spark, data_dir)
    meets_threshold = (F.col("quality_score") >= threshold).alias("kept")
    return (
        QualityClassifier.fit(docs)
        .score(docs)
        .select("doc_id", "quality_score", meets_threshold)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and check them against thresholds calibrated by language."""
    results_df, _ = apply_quality_rules(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score all documents with a Katz model fit on 6/7 of them and an add-one unigram baseline."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_corpus = katz.tokenize(docs.filter(~is_held_out))
    model = katz.KatzModel.fit(train_corpus, order)
    return model.score(train_corpus + katz.tokenize(docs.filter(is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.estimates.n_tokens).cast("long").alias("train_tokens"),
        F.col("add_one_log10").alias("base_score"),
        F.col("log10_probability").alias("score"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, ordered by kind and then start.

    The counts and ``base_sha256`` (a digest for comparing runs) cover only high-confidence spans,
    which need no context. ``spans`` also includes those supported by context or an extra checksum.
    """
    kinds = list(
        dict.fromkeys(
            r.kind for r in pii.HIGH_CONFIDENCE_RECOGNIZERS + pii.CONTEXTUAL_RECOGNIZERS
        )
    )

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        ordered = F.concat(*(filter_by_kind(spans, kind) for kind in kinds))
        entries = F.transform(
            ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    high_confidence_spans = F.filter(
        "spans", lambda span: span["recognizer"] < len(pii.HIGH_CONFIDENCE_RECOGNIZERS)
    )
    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(high_confidence_spans, r.kind))
            .cast("long")
            .alias(f"n_{r.kind}")
            for r in pii.HIGH_CONFIDENCE_RECOGNIZERS
        ),
        F.sha2(format_spans(high_confidence_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    model_path = resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), model_path).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's sequence id and offset."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    docs = read_documents(spark, data_dir)
    chunks_df = pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SequencePacker(CONTEXT_TOKENS)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, best-matching benchmark item and coverage."""
    flagged_df = flag_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    match_cols = "item_id", "matched_tokens", "coverage", "changed_slots"
    return flagged_df.select("doc_id", "contaminated", *match_cols)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and mark which one to keep in each cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line anywhere in the corpus."""
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", n_removed
    )
