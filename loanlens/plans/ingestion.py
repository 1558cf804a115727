"""Jobs that ingest, upsert, audit and export the loan panel."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.audit import audit_histories
from loanlens.operators.history import get_latest_records
from loanlens.operators.joins import join_lookup
from loanlens.operators.ordering import with_row_number
from loanlens.runtime import checkpoint, run_concurrently, repartition_if_needed
from loanlens.sources.committed import CommittedTable
from loanlens.sources.ledger import TapeLedger
from loanlens.sources.output import JobOutput
from loanlens.sources.schemas import PANEL_COLUMNS, PANEL_KEY, table_schema
from loanlens.sources.tables import read_panel, read_table
from loanlens.sources.tapes import list_tape_files, read_tape_files
from loanlens.sources.versioned import VersionedTable

PREVIEW_ROWS = 5
FILES_PER_COMMIT = 10_000

# Deduplication order: keep the last received version of a row, breaking ties by highest update ID.
UPDATE_VERSION = ("received_at", "update_id")


def load_loan_tape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tape_dir: str | None = None,
) -> DataFrame:
    """Load CSV loan tapes into a typed panel table, and quarantine invalid lines with a reason.

    Tapes are read from ``tape_dir`` if given, otherwise from the ``tape_lines`` table. Loading is
    incremental: only files that are new to ``output_dir`` or have changed are processed. Each
    file is committed atomically, so an interrupted load is safe to rerun.
    """
    ledger = TapeLedger(
        spark, JobOutput(spark, output_dir, "load_loan_tape").path("tapes")
    )
    if tape_dir:
        pending = checkpoint(
            ledger.pending(list_tape_files(spark, tape_dir))
        ).toLocalIterator()
        while paths := [row.path for row in islice(pending, FILES_PER_COMMIT)]:
            ledger.load(read_tape_files(spark, paths))
    else:
        lines = read_table(spark, data_dir, "tape_lines")
        checksum = F.expr("bit_xor(xxhash64(line_no, line_text)) AS file_version")
        pending = ledger.pending(lines.groupBy("file_id").agg(checksum))
        lines = join_lookup(
            repartition_if_needed(lines, "file_id", "line_no"), pending, ["file_id"]
        )
        ledger.load(lines.withColumn("file_name", F.lit(None).cast("string")))
    return ledger.read(["good"]).select("file_id", *PANEL_COLUMNS)


def merge_panel_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert late-arriving rows and corrections into the panel, keeping each row's latest version.

    The first run initialises ``output_dir`` from ``loan_panel``. Later runs write only the batch
    in ``panel_updates``. If ``compact`` is set, all update batches are then compacted into the
    panel's period partitions. The merge is idempotent and independent of batch order. Rows with a
    null period are quarantined.
    """
    output = JobOutput(spark, output_dir, "merge_panel_updates")
    schema = table_schema("panel_updates")
    panel = VersionedTable(
        spark, output.path("panel"), schema, PANEL_KEY, UPDATE_VERSION
    )
    quarantine = CommittedTable(spark, output.path("quarantine"), schema)
    batch_df = read_table(spark, data_dir, "panel_updates")
    if not panel.commits():
        batch_df = batch_df.unionByName(
            read_panel(spark, data_dir), allowMissingColumns=True
        )
    # Commit the panel last, because a rerun skips the base rows once a panel commit exists.
    quarantine.append(batch_df.filter("obs_time IS NULL").exceptAll(quarantine.read()))
    panel.upsert(batch_df.filter("obs_time IS NOT NULL"))
    if compact:
        panel.compact()
    return panel.read().select(*PANEL_COLUMNS)


def audit_loan_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each loan's updated history for gaps and inconsistencies, and classify its outcome.

    Rows of loans that pass are written to ``sound_panel``. All rows of loans that fail are
    written to ``quarantine``, where each invalid row lists its ``reasons``.
    """
    updates = read_table(spark, data_dir, "panel_updates")
    versions = updates.unionByName(
        read_panel(spark, data_dir), allowMissingColumns=True
    )
    panel = get_latest_records(
        versions.filter("obs_time IS NOT NULL"), PANEL_KEY, UPDATE_VERSION, ["id"]
    )
    audited_df, loan_summary = audit_histories(panel.select(*PANEL_COLUMNS))
    output = JobOutput(spark, output_dir, "audit_loan_histories")
    passed_df = audited_df.filter("passed").drop("reasons")
    failed_df = audited_df.filter("NOT passed")
    run_concurrently(
        spark,
        lambda: output.write("sound_panel", passed_df.drop("passed")),
        lambda: output.write("quarantine", failed_df.drop("passed")),
    )
    return loan_summary


def sorted_panel_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel sorted by loan and period, with consecutive row numbers and a short preview.

    Reading the ``panel`` files in filename order preserves the global sort order.
    """
    output = JobOutput(spark, output_dir, "sorted_panel_export")
    sort_keys = ["id", F.asc_nulls_last("obs_time")]
    numbered_df = with_row_number(read_panel(spark, data_dir), sort_keys, "row_no")
    exported_df = output.write("panel", numbered_df.select("row_no", *PANEL_COLUMNS))
    preview_df = (
        exported_df.filter(f"row_no < {PREVIEW_ROWS}")
        .orderBy("row_no")
        .limit(PREVIEW_ROWS)
    )
    output.write("preview", preview_df)
    return exported_df.select("row_no", "id", "obs_time", "default_time")
