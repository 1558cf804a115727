"""Helpers for shared storage, caching and size-limited collection to the driver.

All lineage truncation goes through :func:`checkpoint` or :func:`stash`, and all small-table size
checks go through :func:`materialize`, so the rules that keep jobs safe on a cluster are defined
in one place.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructField, StructType

from loanlens.functions.sqltext import quote

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SMALL_TABLE_ROWS = 200_000
SMALL_TABLE_BYTES = 32 * 2**20

# Small row groups let a file be split evenly across read tasks.
ROW_GROUP_BYTES = 8 * 2**20

_KNOWN_LARGE_DFS: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and default job output.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="loanlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a wide transformation."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def estimate_num_tasks(spark: SparkSession, size: int, per_task: int) -> int:
    """Return a task count averaging at most ``per_task`` each, using all cores if worthwhile."""
    min_tasks = min(spark.sparkContext.defaultParallelism, 32 * size // per_task + 1)
    return max(-(-size // per_task), min_tasks)


def repartition_if_needed(df: DataFrame, *key: str) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key) if df.rdd.getNumPartitions() < num_cores else df
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame) -> DataFrame:
    """Checkpoint a large, repeatedly read DataFrame to Parquet. Row order is not preserved.

    Unlike :func:`checkpoint`, which stores whole, uncompressed rows, this allows column pruning
    on each read. The files are left in the shared directory.
    """
    return _checkpoint_to_parquet(df, new_shared_path(df.sparkSession, "stash"))


@contextmanager
def stashed(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` to Parquet like :func:`stash`, and delete the new directory on exit."""
    spark = df.sparkSession
    path = new_shared_path(df.sparkSession, "stash")
    try:
        yield _checkpoint_to_parquet(df, path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _checkpoint_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local DataFrame from small results, such as coefficients, and a DDL ``schema``."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect model state, such as category levels, raising if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit} {description}: too many to keep in a model"
        )
    return rows


def materialize(df: DataFrame) -> DataFrame:
    """Materialise a summary table, converting it to a local DataFrame if it is small enough.

    The size is measured while checkpointing, so no rows are collected to the driver until it is
    known. Materialising the result again is a no-op.
    """
    if df.isLocal() or df in _KNOWN_LARGE_DFS:
        return df
    metrics = Observation()
    row_bytes = " + ".join(["0L", *map(_field_size_sql, df.schema)])
    checkpointed = checkpoint(
        df.observe(metrics, F.expr("count(*) n"), F.expr(f"sum({row_bytes}) bytes"))
    )
    if (
        metrics.get["n"] > SMALL_TABLE_ROWS
        or (metrics.get["bytes"] or 0) > SMALL_TABLE_BYTES
    ):
        _KNOWN_LARGE_DFS.add(checkpointed)
        return checkpointed
    return df.sparkSession.createDataFrame(checkpointed.toArrow(), df.schema)


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "8"
    return f"8 + coalesce(octet_length(string({quote(field.name)})), 0)"


def compact(df: DataFrame) -> DataFrame:
    """Coalesce a local DataFrame to one partition so that it is grouped or written in one task."""
    return df.coalesce(1) if df.isLocal() else df
