"""Tests for deduplicating to the latest version of each record with bounded partition sizes."""

import pytest
from pyspark.sql import functions as F

from loanlens.operators import history
from loanlens.sources.versioned import VersionedTable
from tests.support import assert_same_rows, to_pandas

KEY_COLUMNS = ["id", "obs_time"]


@pytest.fixture
def versions(spark, monkeypatch):
    """Create two versions of 6,000 keys, plus 12,000 of the first. Target 1,000 rows per task."""
    monkeypatch.setattr(history, "SORTED_VALUES_PER_TASK", 3000, raising=False)
    key_expr = "IF(id < 12000, id % 6000, 0)"
    return spark.range(24_000).selectExpr(
        f"{key_expr} DIV 4 id", f"{key_expr} % 4 obs_time", "id version"
    )


def test_partitions_scale_with_row_count_and_colocate_loan_records(versions):
    latest_df = history.get_latest_records(versions, KEY_COLUMNS, ["version"], ["id"])
    actual = to_pandas(latest_df.withColumn("task", F.spark_partition_id()))
    assert sorted(actual.version) == [*range(6001, 12_000), 23_999]
    assert (
        actual.task.nunique() == 24 and actual.groupby("id").task.nunique().max() == 1
    )


def test_upsert_does_not_sort_before_shuffle(
    spark, versions, tmp_path, monkeypatch, capsys
):
    original_write = VersionedTable._write

    def explain_and_write(self, rows, by):
        rows.explain()
        return original_write(self, rows, by)

    monkeypatch.setattr(VersionedTable, "_write", explain_and_write)
    schema = "id bigint, obs_time bigint, version bigint"
    table = VersionedTable(spark, str(tmp_path), schema, KEY_COLUMNS, ["version"])
    table.upsert(versions.where("version < 12000"))
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "Range" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
    table.upsert(versions)
    assert sorted(to_pandas(table.read()).version) == [*range(6001, 12_000), 23_999]


@pytest.mark.parametrize("compact", [False, True])
def test_skewed_period_is_split_into_bounded_write_tasks(
    spark, tmp_path, monkeypatch, compact
):
    # Target 1,000 rows per sort task. One period has 6,000 rows, and twenty have 100 each.
    monkeypatch.setattr(history, "SORTED_VALUES_PER_TASK", 3000)
    df = spark.range(8000).selectExpr(
        "id", "IF(id < 2000, id % 20, -1) obs_time", "0L version"
    )
    schema = "id bigint, obs_time bigint, version bigint"
    table = VersionedTable(spark, str(tmp_path), schema, KEY_COLUMNS, ["version"])
    table.upsert(df)
    if compact:
        table.upsert(df := df.withColumn("version", df.version + 1))
        table.compact()
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1)
    stored = to_pandas(table.read().withColumn("task", task_id))
    assert_same_rows(stored.drop(columns="task"), df)
    assert stored.task.value_counts().max() <= 1100
    assert stored[stored.obs_time >= 0].groupby("obs_time").task.nunique().max() <= 2
