"""Streaming jobs.

Each run processes the files that have arrived since the last run with the same ``output_dir`` and
then exits, so it can be scheduled as often as needed and safely interrupted. Watermarks are not
used, because rows can arrive years late and none may be dropped. State is therefore kept in
RocksDB, which is not limited by executor memory.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanlens.functions.sqltext import all_not_null
from loanlens.models.glm import GlmModel, fit_logit
from loanlens.sources import files
from loanlens.sources.committed import CommittedTable
from loanlens.sources.output import JobOutput
from loanlens.sources.schemas import PANEL_KEY
from loanlens.sources.tables import read_panel, stream_table
from loanlens.sources.versioned import VersionedTable
from loanlens.validation.calibration import critical_count
from loanlens.validation.report import error_metrics

SCORING_FEATURES = ("fico_orig_time", "ltv_time", "gdp_time")

# Compact the current scores table at the end of a run if at least this many batches are pending.
COMPACT_AFTER = 32

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()

_RATES_SCHEMA = (
    "obs_time bigint, state_orig_time string, n bigint, defaults bigint, default_rate double, "
    "balance double"
)
_CURRENT_SCORES_SCHEMA = "model_name string, id bigint, obs_time bigint, recorded_at timestamp, fit double, outcome int"
_CALIBRATION_SCHEMA = (
    "model_name string, obs_time bigint, n bigint, defaults bigint, mean_fit double, "
    "brier_score double, breach boolean"
)


def stream_default_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of default rates per period and state, deduplicating redelivered rows."""
    output = JobOutput(spark, output_dir, "stream_default_rates")
    table = CommittedTable(spark, output.path("rates"), _RATES_SCHEMA)
    rates = (
        stream_table(spark, data_dir, "loan_panel", files_per_batch)
        .select(*PANEL_KEY, "state_orig_time", "default_time", "balance_time")
        .filter(all_not_null("obs_time", "state_orig_time", "default_time"))
        .transform(_deduplicate_stream, PANEL_KEY)
        .groupBy("obs_time", "state_orig_time")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(default_time) AS defaults"),
            F.expr("sum(default_time) / count(*) AS default_rate"),
            F.expr("sum(coalesce(balance_time, 0)) AS balance"),
        )
    )
    writer = rates.writeStream.outputMode("complete")
    _process_available_files(
        spark, output, writer.foreachBatch(lambda batch_df, _: table.replace(batch_df))
    )
    return table.read()


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score late-arriving and corrected rows, processing each update exactly once.

    The logit model is loaded from ``model.json`` in the output directory. If that file does not
    exist, the model is first fitted on the panel and saved there.
    """
    output = JobOutput(spark, output_dir, "stream_score_updates")
    model_path = output.path("model.json")
    scores_path = output.path("scores")
    if not files.exists(spark, model_path):
        panel = read_panel(spark, data_dir)
        fit_logit(panel, "default_time", SCORING_FEATURES).save(spark, model_path)
    scores = (
        GlmModel.load(spark, model_path)
        .transform(
            stream_table(spark, data_dir, "panel_updates", files_per_batch), "pd"
        )
        .select("update_id", *PANEL_KEY, "pd")
        .transform(_deduplicate_stream, ["update_id"])
    )
    _process_available_files(
        spark, output, scores.writeStream.format("parquet").option("path", scores_path)
    )
    return spark.read.schema(scores.schema).parquet(scores_path)


def stream_calibration_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain calibration metrics per model and period, and flag excess defaults.

    A later score supersedes an earlier one for the same loan and period, but a running aggregate
    cannot retract the earlier value. Each batch is therefore upserted into a table of current
    scores, and metrics are recomputed for the affected periods. Both steps are idempotent.
    """
    output = JobOutput(spark, output_dir, "stream_calibration_monitor")
    key_cols = ["model_name", *PANEL_KEY]
    version_cols = ["recorded_at", "fit", "outcome"]
    scores_table = VersionedTable(
        spark,
        output.path("current_scores"),
        _CURRENT_SCORES_SCHEMA,
        key_cols,
        version_cols,
    )
    calibration_table = CommittedTable(
        spark, output.path("calibration"), _CALIBRATION_SCHEMA
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        periods = scores_table.upsert(batch_df)
        if periods:
            metrics_df = error_metrics(
                scores_table.read(periods), ["model_name", "obs_time"]
            ).select(
                *("model_name", "obs_time", "n", "defaults", "mean_fit", "brier_score"),
                (F.col("defaults") > critical_count("n", "mean_fit")).alias("breach"),
            )
            calibration_table.replace(
                calibration_table.read()
                .filter(~F.col("obs_time").isin(periods))
                .union(metrics_df)
            )

    scores = stream_table(spark, data_dir, "pd_scores", files_per_batch)
    scores = scores.filter(all_not_null("obs_time", "fit", "outcome")).select(
        *key_cols, *version_cols
    )
    _process_available_files(
        spark, output, scores.writeStream.foreachBatch(process_batch)
    )
    if scores_table.pending_batches() >= COMPACT_AFTER:
        scores_table.compact()
    return calibration_table.read()


def _deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming rows with the same key are identical.

    Streaming deduplication has no map-side combine, so duplicates are first dropped within each
    Arrow batch. Otherwise all duplicates of a hot key would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def _process_available_files(
    spark: SparkSession, output: JobOutput, writer: DataStreamWriter
) -> None:
    """Process all available files, resuming from the checkpoint in ``output``."""
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", output.path("progress")
    )
    with _default_state_settings(spark):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [
            name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        try:
            for name in unset_keys:
                spark.conf.set(name, _STATE_SETTINGS[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
