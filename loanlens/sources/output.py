"""Output directory for a job's tables and models."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.runtime import compact, new_shared_path, run_concurrently
from loanlens.sources.stored import Stored


class JobOutput:
    """A job's output directory, defaulting to a new one under the shared directory.

    Existing output is never overwritten. Writing a table that already exists raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, job_name)
        )

    def path(self, name: str) -> str:
        """Return the path of the table or document called ``name``."""
        return f"{self.folder}/{name}"

    def save(self, name: str, model: Stored) -> None:
        """Save a fitted model as a JSON document."""
        model.save(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
        compact(df).write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_splits(self, df: DataFrame) -> DataFrame:
        """Write ``train`` and ``test`` tables based on the ``split`` column and return their union."""
        train_df, test_df = run_concurrently(
            self.spark,
            lambda: self.write("train", df.filter("split = 'train'")),
            lambda: self.write("test", df.filter("split = 'test'")),
        )
        return train_df.union(test_df)
