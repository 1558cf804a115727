"""Intermediate tables materialised in shared storage so that they survive executor loss."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.joins import salted_join
from loanlens.runtime import new_shared_path

SMALL_ROWS = 600_000
SMALL_TABLE_BYTES = 8 * 2**20
SINGLE_TASK_MAX_ROWS = 200_000

_WRITE_SPARK_CONF = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile longer methods, so skip whole-stage codegen for wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_WRITE_OPTIONS = {
    # A row may hold megabytes of packed values, and readers decode up to a row group at a time.
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    # Most columns are hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class ScratchTable:
    """A materialised table, with its size and the metrics observed during the write."""

    df: DataFrame
    path: str
    n_rows: int
    n_bytes: int
    figures: Mapping[str, object]

    @property
    def is_small(self) -> bool:
        """Whether the table is known to be small enough to broadcast."""
        return self.n_rows <= SMALL_ROWS and self.n_bytes <= SMALL_TABLE_BYTES

    @property
    def compact(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if small so cheap operations avoid shuffles."""
        return (
            self.df.coalesce(1)
            if self.is_small and self.n_rows <= SINGLE_TASK_MAX_ROWS
            else self.df
        )

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if small. Intended for joins without key skew."""
        return F.broadcast(self.df) if self.is_small else self.df

    def join_to(
        self, left_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to a possibly skewed ``left_df``: broadcast this table if small, else salt the keys."""
        if self.is_small:
            return left_df.join(F.broadcast(self.df), list(on), how)
        return salted_join(left_df, self.df, on, how)


class ScratchSpace:
    """A new folder below ``spark.checkpoint.dir`` for the tables of one run of an operator.

    Tables that the operator's lazy result reads have to stay; all others are dropped early.
    """

    def __init__(self, spark: SparkSession, purpose: str, compression: str = "snappy"):
        self.spark = spark
        self._options = {**_WRITE_OPTIONS, "compression": compression}
        self._folder = new_shared_path(spark, purpose)
        self._numbers = count()
        self._made: set[str] = set()

    def store(self, name: str, df: DataFrame, **figures: Column) -> ScratchTable:
        """Materialise ``df`` as Parquet, observing the ``figures`` aggregates during the write."""
        path = f"{self._folder}/{next(self._numbers):03d}-{name}"
        observation = Observation()
        metric_cols = [value.alias(key) for key, value in figures.items()]
        observed_df = df.observe(
            observation, F.count("*").alias("n_rows"), *metric_cols
        )
        with session_settings(self.spark, _WRITE_SPARK_CONF):
            observed_df.write.options(**self._options).parquet(path)
        self._made.add(path)
        fs, hadoop_path = self._locate(path)
        n_bytes = fs.getContentSummary(hadoop_path).getLength()
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        metrics = observation.get
        return ScratchTable(stored_df, path, metrics["n_rows"], n_bytes, metrics)

    def drop(self, *tables: ScratchTable) -> None:
        """Delete tables stored by this instance. Raise ``ValueError`` for any other table."""
        for table in tables:
            if table.path not in self._made:
                raise ValueError(f"{table.path} was not stored by this run")
            self._made.remove(table.path)
            fs, hadoop_path = self._locate(table.path)
            fs.delete(hadoop_path, True)

    def _locate(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_settings = {
        name: original_value
        for name, value in settings.items()
        if (original_value := spark.conf.get(name)) != value
    }
    try:
        for name in original_settings:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, original_value in original_settings.items():
            spark.conf.set(name, original_value)
