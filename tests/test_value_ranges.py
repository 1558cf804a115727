"""Test range-partitioned ranking with a bounded number of rows per task."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators import ordering
from loanlens.validation.discrimination import auc
from tests import brute_force as brute
from tests.support import assert_same_rows, to_pandas


def test_task_count_scales_with_rows_without_changing_auc(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANKED_ROWS_PER_TASK", 1000)
    scores = spark.range(24_000).selectExpr(
        "IF(id % 3 = 0, 0.5D, sin(id)) AS fit",
        "int(sin(id) + cos(3 * id) > 1) AS outcome",
    )
    with ordering.value_ranges(scores, "fit", {"size": F.lit(1)}) as ranges:
        counts = to_pandas(ranges.tally({}).withColumn("task", F.spark_partition_id()))
        temp_files = [
            Path(uri.removeprefix("file://")) for uri in ranges.rows.inputFiles()
        ]
        assert ranges.tasks == 24 and 0.5 in ranges.splits and temp_files[0].exists()
    assert not any(path.exists() for path in temp_files)
    assert counts["size"].sum() == 24_000 and counts.fit.is_unique
    assert counts.task.value_counts().max() < 3000
    pdf = to_pandas(scores)
    assert auc(scores).first().auc == pytest.approx(
        brute.auc(pdf.fit, pdf.outcome), abs=1e-12
    )


def test_running_totals_match_window_sum_for_special_floats(spark):
    edge_cases = "array(0D, -0D, double('nan'), double('inf'), double('-inf'), NULL, double(id % 200))"
    df = spark.range(2000).selectExpr(
        "string(id % 3) AS model",
        f"{edge_cases}[int(id % 7)] AS fit",
        "IF(id % 5 > 2, id, NULL) AS loss",
    )
    measures = {"n": F.lit(1), "loss": F.col("loss")}
    with ordering.value_ranges(df, "fit", measures, ["model"]) as ranges:
        aggregates = to_pandas(ranges.tally({}).drop("_range"))
        totals = to_pandas(ranges.running_totals({"through": "n"}))
    expected = df.groupBy("model", "fit").agg(
        F.expr("count(*) n"), F.expr("sum(loss) loss")
    )
    assert_same_rows(aggregates, expected)
    running_count = F.sum("n").over(Window.partitionBy("model").orderBy("fit"))
    assert_same_rows(
        totals, expected.withColumn("through", running_count).where("fit IS NOT NULL")
    )


def test_auc_is_undefined_for_empty_input(spark):
    scores = spark.range(0).selectExpr("id", "double(id) AS fit", "id AS outcome")
    assert auc(scores).collect() == [(None,)] and auc(scores, ["id"]).collect() == []
