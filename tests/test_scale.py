"""Test large-cluster code paths on small data by lowering the thresholds that trigger them."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loanlens import runtime
from loanlens.models import design
from loanlens.models.linear import LeastSquares
from loanlens.operators.blocks import cached_blocks, pack
from loanlens.operators.joins import join_lookup, salted_join
from loanlens.plans import extracts, profiles
from loanlens.sources.output import JobOutput
from loanlens.sources.tables import read_table
from loanlens.validation import calibration, select_valid_scores
from loanlens.validation.report import write_report
from tests.support import assert_same_rows, to_pandas, settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def with_scan_counter(df):
    """Return an instrumented ``df`` and a function reporting how many times it was scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN 7 ELSE nullif(id, 5) END AS key"
    skewed_df = spark.range(0, 48_000, numPartitions=16).selectExpr(key_expr)
    lookup_df = spark.range(0, 48_000, 2).selectExpr("int(id) AS key", "-id AS value")
    with settings(spark, NO_AUTOMATIC_BROADCAST | NO_COALESCING):
        joined = salted_join(skewed_df, lookup_df, ["key"], how)
        joined = to_pandas(joined.withColumn("task", F.spark_partition_id()))
    assert_same_rows(joined.drop(columns="task"), skewed_df.join(lookup_df, "key", how))
    assert joined.groupby(["key", "task"]).size().max() <= 8000


def test_predicate_pushdown_and_column_pruning(spark, small_book, capsys):
    plan = get_executed_plan(extracts.prime_extract(spark, small_book), capsys)
    assert (
        "GreaterThanOrEqual(fico_orig_time,800)" in plan and "balance_time" not in plan
    )
    plan = get_executed_plan(profiles.period_risk_trend(spark, small_book), capsys)
    assert "Not(EqualTo(ltv_orig_time,0.0))" in plan and "state_orig_time" not in plan


def test_cached_blocks_are_recomputed_after_eviction(spark):
    with cached_blocks(pack(spark.range(50_000))) as blocks:
        total = blocks.reduce(lambda block: block.sum())
        spark.catalog.clearCache()
        assert blocks.reduce(lambda block: block.sum()) == total == 50_000 * 49_999 / 2


def test_checkpoint_uses_configured_directory(spark):
    runtime.checkpoint(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_large_lookup_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 100)
    lookup_df, get_scan_count = with_scan_counter(spark.range(0, 2000, 2))
    lookup_df = runtime.materialize(lookup_df)
    counts = [
        join_lookup(spark.range(3000), lookup_df, ["id"], how).count()
        for how in ("semi", "anti")
    ]
    assert counts == [1000, 2000] and get_scan_count() == 1
    assert not lookup_df.isLocal() and runtime.materialize(lookup_df) is lookup_df


def test_table_over_byte_limit_is_not_materialized_locally(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", 10_000)
    assert runtime.materialize(spark.range(5).selectExpr("repeat('x', 100)")).isLocal()
    assert not runtime.materialize(
        spark.range(5).selectExpr("array(repeat('x', 5000))")
    ).isLocal()


@pytest.mark.parametrize("table", ["pd_scores", "lgd_scores"])
def test_report_scans_scores_three_times(spark, small_book, tmp_path, table):
    scores_df, get_scan_count = with_scan_counter(
        select_valid_scores(read_table(spark, small_book, table))
    )
    output = JobOutput(spark, tmp_path, "report")
    write_report(output, scores_df, ["model_name"], continuous=table == "lgd_scores")
    assert get_scan_count() == 3


def test_lasso_reports_non_convergence_at_iteration_limit(spark, monkeypatch, caplog):
    df = spark.range(100).selectExpr("id AS a", "id + id % 3 AS b", "id % 7 + id AS y")
    problem = LeastSquares(df, "y", ["a", "b"])
    monkeypatch.setattr(design, "_MAX_SWEEPS", 2)
    assert [problem.penalized(l1).converged for l1 in (0, 1)] == [True, False]
    assert "did not converge" in caplog.text
