"""Summary metrics and the standard validation report, including its chart data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.distributions import binomial_upper_tail
from loanlens.functions.scalars import entropy, row_log_loss
from loanlens.functions.sqltext import all_not_null, quote
from loanlens.operators.correlation import pearson
from loanlens.operators.joins import join_group_stats
from loanlens.runtime import compact, materialize, run_concurrently
from loanlens.sources.output import JobOutput
from loanlens.validation.calibration import jeffreys_p
from loanlens.validation.discrimination import auc
from loanlens.validation.ranked import RankedScores

REPORT_METRICS = (
    "mean_outcome",
    "mean_fit",
    "auc",
    "r2_ols",
    "r2",
    "rmse",
    "log_loss",
    "binomial_p",
    "jeffreys_p",
)


def error_metrics(
    scores: DataFrame, by: Sequence[str] = (), label_col: str = "outcome"
) -> DataFrame:
    """Compute counts, means, squared errors and log loss in a single aggregation.

    ``r2`` compares the squared error with the outcome's variance and can be negative, whereas
    ``r2_ols`` is the squared correlation. ``defaults`` and ``log_loss`` use the binary column
    ``label_col``. ``in_range`` is true if all predictions and outcomes are in [0, 1].
    """
    mse_sql = "avg((fit - outcome) * (fit - outcome))"
    r2_sql = f"1 - try_divide({mse_sql}, var_pop(outcome))"
    return scores.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if({quote(label_col)} = 1) AS defaults"),
        F.expr("avg(outcome) AS mean_outcome"),
        F.expr("avg(fit) AS mean_fit"),
        F.pow(pearson("fit", "outcome"), 2).alias("r2_ols"),
        F.expr(f"IF(min(outcome) < max(outcome), {r2_sql}, NULL) AS r2"),
        F.expr(f"{mse_sql} AS brier_score"),
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.avg(row_log_loss("fit", label_col)).alias("log_loss"),
        F.expr("every(fit BETWEEN 0 AND 1 AND outcome BETWEEN 0 AND 1) AS in_range"),
    )


def ranking_metrics(
    scores: DataFrame, by: Sequence[str] = (), label_col: str = "outcome"
) -> DataFrame:
    """Compute :func:`error_metrics` and the exact ``auc`` against ``label_col`` concurrently."""
    labeled_scores = scores.select(*by, "fit", F.col(label_col).alias("outcome"))
    errors_df, auc_df = run_concurrently(
        scores.sparkSession,
        lambda: materialize(error_metrics(scores, by, label_col)),
        lambda: materialize(auc(labeled_scores, by)),
    )
    return join_group_stats(errors_df, auc_df, by)


def validation_metrics(
    scores: DataFrame, by: Sequence[str] = (), continuous: bool = False
) -> DataFrame:
    """Compute :func:`ranking_metrics` plus ``binomial_p`` and ``jeffreys_p``.

    Both p-values, ``auc`` and ``log_loss`` treat the prediction as a probability and are null for
    groups with values outside [0, 1]. For these metrics, a ``continuous`` outcome is binarized:
    1 if it is at least the group mean, otherwise 0.
    """
    if continuous:
        group_means = scores.groupBy(*by).agg(
            F.expr("least(avg(outcome), max(outcome)) AS _mean")
        )
        return _with_calibration_tests(
            ranking_metrics(_with_binary_label(scores, group_means, by), by, "_high")
        )
    return _with_calibration_tests(ranking_metrics(scores, by))


def holdout_metrics(scores: DataFrame, label_col: str, by: Sequence[str]) -> DataFrame:
    """Compute :func:`validation_metrics` for a PD model, with ``default_rate`` and ``mean_pd``."""
    return validation_metrics(
        scores.withColumn("outcome", F.col(label_col)), by
    ).withColumnsRenamed({"mean_outcome": "default_rate", "mean_fit": "mean_pd"})


def write_report(
    output: JobOutput,
    scores: DataFrame,
    by: Sequence[str] = (),
    time_col: str = "obs_time",
    continuous: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Write the four validation report tables under ``report/`` and return the metrics.

    The tables are ``metrics``, ``real_fit`` (observed vs. predicted per period), ``fit_histogram``
    and the decile ``calibration`` curve. ``scores`` is scanned three times, so materialize it
    first if it is expensive to compute.
    """
    spark = scores.sparkSession
    period_stats = scores.groupBy(*by, time_col).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(fit) AS mean_fit"),
        F.expr("sum(outcome) AS outcomes"),
        F.expr("max(outcome) AS highest"),
    )
    label_col = "outcome"
    if continuous:
        period_stats = materialize(period_stats)
        mean_expr = F.expr("least(sum(outcomes) / sum(n), max(highest)) AS _mean")
        scores, label_col = (
            _with_binary_label(
                scores, compact(period_stats).groupBy(*by).agg(mean_expr), by
            ),
            "_high",
        )
    period_means = period_stats.filter(all_not_null(*by, time_col)).select(
        *by, time_col, "n", "mean_fit", F.expr("outcomes / n AS mean_outcome")
    )
    ranked, errors_df, _ = run_concurrently(
        spark,
        lambda: RankedScores.of(scores, by, label_col),
        lambda: materialize(error_metrics(scores, by, label_col)),
        lambda: output.write("report/real_fit", period_means),
    )

    def build_metrics() -> DataFrame:
        metric_cols = [
            F.col(name) if decimals is None else F.bround(name, decimals).alias(name)
            for name in REPORT_METRICS
        ]
        return _with_calibration_tests(
            join_group_stats(compact(errors_df), ranked.auc(), by)
        ).select(*by, "n", *metric_cols)

    stored_metrics, *_ = run_concurrently(
        spark,
        lambda: output.write("report/metrics", build_metrics()),
        lambda: output.write("report/fit_histogram", ranked.histogram()),
        lambda: output.write("report/calibration", ranked.calibration()),
    )
    return stored_metrics


def information_summary(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean information content, cross-entropy and entropy for predictions in [0, 1].

    ``base_entropy`` is the cross-entropy of always predicting the group's default rate.
    """
    cross_entropy = F.avg(row_log_loss("fit", "outcome"))
    return (
        scores.filter("fit BETWEEN 0 AND 1")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            (cross_entropy / math.log(2)).alias("information_bits"),
            cross_entropy.alias("cross_entropy"),
            F.avg(entropy("fit")).alias("entropy"),
            entropy(F.avg("outcome")).alias("base_entropy"),
        )
    )


def _with_binary_label(
    scores: DataFrame, group_means: DataFrame, by: Sequence[str]
) -> DataFrame:
    return join_group_stats(scores, group_means, by).withColumn(
        "_high", F.expr("int(outcome >= _mean)")
    )


def _with_calibration_tests(metrics: DataFrame) -> DataFrame:
    probability_metrics = {
        "auc": F.col("auc"),
        "log_loss": F.col("log_loss"),
        "binomial_p": binomial_upper_tail("defaults", "n", "mean_fit"),
        "jeffreys_p": jeffreys_p("defaults", "n", "mean_fit"),
    }
    in_range = F.col("in_range")
    return metrics.withColumns(
        {name: F.when(in_range, expr) for name, expr in probability_metrics.items()}
    )
