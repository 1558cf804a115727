"""Merge-on-read tables whose upsert cost is proportional to the batch size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.history import get_latest_records, estimate_sort_tasks
from loanlens.operators.joins import join_lookup
from loanlens.runtime import collect_bounded, create_local_df, materialize
from loanlens.sources.committed import CommittedTable

_CHANGES = "changes"


class VersionedTable(CommittedTable):
    """A table holding the row with the highest ``version`` per ``key``, partitioned by ``obs_time``.

    The first batch becomes the base. Later batches are appended and merged with the base on read,
    deduplicating only the changed keys. :meth:`compact` merges them into the base permanently.
    Versions are stored with the rows, so upserts are idempotent and order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.key, self.version = list(key), list(version)

    def upsert(self, df: DataFrame) -> list[int]:
        """Upsert a batch and return the affected periods. ``obs_time`` must not be null."""
        partitions = self._parts()
        latest_df = get_latest_records(df, self.key, self.version)
        if not partitions:
            partitions = self._write_periods(latest_df, df)
            self._commit(partitions)
            return sorted(map(int, partitions))
        batch_paths = {_CHANGES: list(self._write(latest_df, None).values())}
        self._commit(
            partitions
            | {_CHANGES: partitions.get(_CHANGES, []) + batch_paths[_CHANGES]}
        )
        return self._changed_periods(batch_paths)

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to the periods in ``parts``."""
        snapshot = self._parts()
        base_df = self._rows_in(
            snapshot, snapshot.keys() - {_CHANGES} if parts is None else parts
        )
        if _CHANGES not in snapshot:
            return base_df
        changes_df = self._rows_in(snapshot, [_CHANGES])
        if parts is not None:
            changes_df = changes_df.filter(F.col("obs_time").isin(list(parts)))
        changed_keys = materialize(changes_df.select(*self.key).distinct())
        candidates_df = join_lookup(
            base_df, changed_keys, self.key, "left_semi"
        ).unionByName(changes_df)
        unchanged_df = join_lookup(base_df, changed_keys, self.key, "left_anti")
        return unchanged_df.unionByName(
            get_latest_records(candidates_df, self.key, self.version)
        ).select(*base_df.columns)

    def pending_batches(self) -> int:
        """Return the number of uncompacted batches that must be merged on read."""
        return len(self._parts().get(_CHANGES, []))

    def compact(self) -> None:
        """Rewrite the partitions affected by pending batches without changing the table's contents."""
        partitions = self._parts()
        if _CHANGES in partitions:
            periods = self._changed_periods(partitions)
            all_versions_df = self._rows_in(partitions, [*periods, _CHANGES])
            rewritten = self._write_periods(self.read(periods), all_versions_df)
            del partitions[_CHANGES]
            self._commit(partitions | rewritten)

    def _changed_periods(self, partitions: dict[str, list[str]]) -> list[int]:
        periods_df = self._rows_in(partitions, [_CHANGES]).select("obs_time").distinct()
        return sorted(row[0] for row in collect_bounded(periods_df, "periods"))

    def _write_periods(
        self, df: DataFrame, all_versions_df: DataFrame
    ) -> dict[str, list[str]]:
        """Write ``df`` partitioned by period.

        Sizes are estimated from ``all_versions_df``, the rows before deduplication, which are
        cheaper to count. Each write task sorts all its rows, so periods are assigned consecutive
        row offsets and split into bounded ranges: small periods share a task, and large periods
        are spread across several.
        """
        period_counts = sorted(
            collect_bounded(all_versions_df.groupBy("obs_time").count(), "periods")
        )
        *offsets, n_rows = accumulate((count for _, count in period_counts), initial=0)
        period_ranges = (
            (*row, offset) for row, offset in zip(period_counts, offsets, strict=True)
        )
        periods_df = create_local_df(
            self.spark, period_ranges, "obs_time bigint, _size bigint, _start bigint"
        )
        n_tasks = estimate_sort_tasks(df, n_rows)
        position = F.col("_start") + F.pmod(F.xxhash64(*self.key), "_size")
        partition_id = (position * n_tasks / max(n_rows, 1)).cast("int")
        repartitioned_df = (
            F.broadcast(periods_df)
            .join(df, "obs_time", "right")
            .repartitionById(n_tasks, partition_id)
        )
        written_paths = self._write(repartitioned_df.select(*df.columns), "obs_time")
        return {period: [folder] for period, folder in written_paths.items()}

    def _settings(self) -> dict[str, object]:
        return {**super()._settings(), "key": self.key, "version": self.version}
