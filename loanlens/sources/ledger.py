"""Append-only ledger of all ingested loan tape lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.joins import join_lookup
from loanlens.sources.committed import CommittedTable
from loanlens.sources.schemas import table_schema
from loanlens.sources.tapes import validate_lines

_SCHEMA = (
    "file_id bigint, file_version bigint, file_name string, load_no int, line_no bigint, "
    f"status string, reason string, line_text string, {table_schema('loan_panel')}"
)
_WITHDRAWN = "withdrawn"


class TapeLedger(CommittedTable):
    """Validated lines, partitioned by status: ``header``, ``skipped``, ``bad`` or ``good``.

    Reloading a file appends one tombstone row for its previous load. Data is never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = _SCHEMA):
        super().__init__(spark, path, schema)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read each file's latest load, optionally limited to the given status partitions."""
        snapshot = self._parts()
        lines = self._rows_in(snapshot, snapshot if partitions is None else partitions)
        if _WITHDRAWN not in snapshot:
            return lines
        tombstones = self._rows_in(snapshot, [_WITHDRAWN]).select("file_id", "load_no")
        return join_lookup(lines, tombstones, tombstones.columns, "left_anti").select(
            *lines.columns
        )

    def pending(self, source_files: DataFrame) -> DataFrame:
        """Return the source files with a new ``file_id`` or a changed ``file_version``."""
        loaded_files = self.read().select("file_id", "file_version").distinct()
        return source_files.join(loaded_files, loaded_files.columns, "left_anti")

    def load(self, lines: DataFrame) -> None:
        """Validate and atomically commit the lines of complete files, superseding earlier loads."""
        batch = validate_lines(lines).withColumn("load_no", F.lit(self.commits()))
        if self.commits():
            loads = self.read().select("file_id", "load_no").distinct()
            stale_loads = loads.join(
                lines.select("file_id").distinct(), "file_id", "left_semi"
            )
            tombstones = stale_loads.withColumn("status", F.lit(_WITHDRAWN))
            batch = batch.unionByName(tombstones, allowMissingColumns=True)
        self.append(batch, by="status")
