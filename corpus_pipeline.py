"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns. Every stage handles empty input, nulls in
any column, duplicate rows and extra columns, and processes text of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.corpus import read_benchmark, read_documents, resolve_tokenizer_path
from loanlens.llm.decontamination import drop_contaminated
from loanlens.llm.jobs import CONTEXT_TOKENS, END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from loanlens.llm.line_dedup import dedup_lines
from loanlens.llm.near_duplicates import drop_near_duplicates
from loanlens.llm.packing import SequencePacker, pack_documents
from loanlens.llm.quality_classifier import QualityClassifier
from loanlens.sources.output import JobOutput


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with no words or rejected by a weakly supervised classifier fit on ``docs``."""
    return QualityClassifier.fit(docs).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and update ``n_chars``.

    No rows are dropped. The next stage treats documents left with no lines as duplicates.
    """
    deduped_df = dedup_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    is_unchanged = F.size("removed_lines") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    updated_row = updated_row.withField(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    return deduped_df.select(
        F.when(is_unchanged, deduped_df.row).otherwise(updated_row).alias("row")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters."""
    return drop_contaminated(docs, read_benchmark(spark, data_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each document and return its chunks with their ids and sequence positions."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SequencePacker(CONTEXT_TOKENS)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each output under its stage name."""
    output = JobOutput(spark, output_dir, "corpus-pipeline")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, data_dir))
    return docs
