"""Crash-safe Parquet tables, updated across runs through atomic commits."""

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loanlens.runtime import create_local_df
from loanlens.sources import files

_DEFAULT_PART = "all"


class CommittedTable:
    """A table whose versioned manifests map each partition to a list of Parquet directories.

    A commit writes new data directories first and the next manifest last. Readers use the latest
    manifest, so commits are atomic and orphaned files from interrupted writes are ignored.
    Superseded directories are not deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at ``path``."""
        _, manifest = _read_latest_manifest(spark, path)
        if not manifest:
            raise FileNotFoundError(f"no committed table at {path}")
        return cls(
            spark, path, **{key: manifest[key] for key in manifest.keys() - {"parts"}}
        )

    def commits(self) -> int:
        """Return the number of commits, or 0 for a new table."""
        return _read_latest_manifest(self.spark, self.path)[0]

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        snapshot = self._parts()
        return self._rows_in(snapshot, snapshot if partitions is None else partitions)

    def append(self, df: DataFrame, by: str | None = None) -> None:
        """Append ``df``, optionally partitioned by the column ``by``."""
        snapshot = self._parts()
        added = self._write(df, by)
        self._commit(
            snapshot | {name: [*snapshot.get(name, []), added[name]] for name in added}
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit({name: [subdir] for name, subdir in self._write(df, None).items()})

    def _parts(self) -> dict[str, list[str]]:
        return _read_latest_manifest(self.spark, self.path)[1].get("parts", {})

    def _rows_in(
        self, snapshot: dict[str, list[str]], names: Iterable[object]
    ) -> DataFrame:
        paths = [
            f"{self.path}/{subdir}"
            for name in names
            for subdir in snapshot.get(str(name), [])
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _settings(self) -> dict[str, object]:
        """Return the constructor arguments to store in the manifest for :meth:`open`."""
        return {"schema": self.schema}

    def _commit(self, snapshot: dict[str, list[str]]) -> None:
        manifest_json = json.dumps({**self._settings(), "parts": snapshot}, indent=1)
        filename = f"{self.commits() + 1:010d}.json"
        files.write_text(self.spark, f"{self.path}/manifests/{filename}", manifest_json)

    def _write(self, df: DataFrame, by: str | None) -> dict[str, str]:
        subdir = f"data/{uuid.uuid4().hex}"
        if by is None:
            df.write.parquet(f"{self.path}/{subdir}")
            return {_DEFAULT_PART: subdir}
        df.withColumn("part", df[by]).write.partitionBy("part").parquet(
            f"{self.path}/{subdir}"
        )
        return {
            name.removeprefix("part="): f"{subdir}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{subdir}")
            if name.startswith("part=")
        }


def _read_latest_manifest(spark: SparkSession, path: str) -> tuple[int, dict]:
    filenames = [
        n for n in files.list_names(spark, f"{path}/manifests") if n.endswith(".json")
    ]
    if not filenames:
        return 0, {}
    manifest_json = files.read_text(spark, f"{path}/manifests/{filenames[-1]}")
    return int(filenames[-1].removesuffix(".json")), json.loads(manifest_json)
