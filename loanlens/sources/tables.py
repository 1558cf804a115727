"""Readers for the input tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources import files
from loanlens.sources.schemas import table_schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(f"{data_dir}/{name}.parquet")


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan panel."""
    return read_table(spark, data_dir, "loan_panel")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream, in arrival order."""
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(table_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
