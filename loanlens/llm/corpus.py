"""Readers for the corpus tables and for tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanlens.runtime import get_parallelism

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
BENCHMARK = "item_id bigint, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are fewer input files than cores."""
    docs = spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")
    if len(docs.inputFiles()) < spark.sparkContext.defaultParallelism:
        return docs.repartition(get_parallelism(spark), "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually annotated labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS).parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must not leak into training data."""
    return spark.read.schema(BENCHMARK).parquet(f"{data_dir}/benchmark.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR.

    The file only needs to exist on the driver, since its contents are serialized with the tasks.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)
