"""Discrimination metrics: AUC, ROC curves and classification metrics at given thresholds.

To avoid ranking a whole group in a single window partition, frequent scores are pre-aggregated
and the scores are split into ranges that are processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.basis import left_closed_bin, round_to_significant_bits
from loanlens.functions.sqltext import number, double_array_literal, quote
from loanlens.operators.joins import join_group_stats
from loanlens.operators.ordering import (
    compute_range_splits,
    value_ranges,
    with_running_totals,
)
from loanlens.runtime import checkpoint, materialize

BAND_BITS = 9

# Use a double because the number of (default, non-default) pairs can overflow a 64-bit integer.
_PAIR_COUNT_SQL = "double(sum(defaults)) * sum(others)"


def auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC: the probability that a default scores above a non-default.

    Ties count as 0.5. Returns one row per group with ``auc``, which is null if a class is absent.
    """
    with value_ranges(scores, "fit", class_flags("outcome"), by) as ranges:
        bands = (
            ranges.tally({"through": "others"})
            .groupBy(*by, F.col("_range").alias("band"))
            .agg(
                F.expr("sum(defaults * (through - others / 2)) AS wins"),
                F.expr("sum(defaults) AS defaults"),
                F.expr("sum(others) AS others"),
            )
        )
        return materialize(auc_from_bands(bands, by).select(*by, "auc"))


def class_flags(label_col: str) -> dict[str, Column]:
    """Return 0/1 indicator columns for ``defaults`` (label 1) and ``others`` (label 0)."""
    return {
        "defaults": F.expr(f"int({quote(label_col)} <=> 1)"),
        "others": F.expr(f"int({quote(label_col)} <=> 0)"),
    }


def approximate_auc(
    scores: DataFrame, by: Sequence[str] = (), max_error: float = 0.005
) -> DataFrame:
    """Compute ``n``, ``defaults`` and an ``auc`` accurate to ``max_error``, usually in one scan.

    Scores are bucketed into narrow bands. Only pairs within a band of unequal scores contribute
    error, at most 0.5 each, so the counts also give an error bound. Groups whose bound exceeds
    ``max_error``, because they are tiny or their scores are clustered, fall back to the exact AUC.
    """
    bands = (
        scores.groupBy(*by, round_to_significant_bits("fit", BAND_BITS).alias("band"))
        .agg(*_class_count_exprs(), F.expr("min(fit) < max(fit) AS mixed"))
        .withColumn("wins", F.expr("defaults * (others / 2)"))
    )
    needs_exact_sql = f"try_divide(sum(IF(mixed, wins, 0)), {_PAIR_COUNT_SQL}) > {number(max_error)} AS doubtful"
    estimates = materialize(auc_from_bands(bands, by, F.expr(needs_exact_sql)))
    if not estimates.filter("doubtful").isEmpty():
        fallback_df = join_group_stats(
            scores, estimates.select(*by, "doubtful"), by
        ).filter("doubtful")
        estimates = join_group_stats(
            estimates, auc(fallback_df, by).withColumnRenamed("auc", "exact"), by
        )
        estimates = estimates.withColumn("auc", F.coalesce("exact", "auc"))
    return estimates.select(*by, "n", "defaults", "auc")


def roc_points(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the full ROC curve: the origin, then one point per distinct score in descending order."""
    counts = checkpoint(_class_counts(scores, by, "fit"))
    sum_exprs = (F.sum(name).alias(f"all_{name}") for name in ("defaults", "others"))
    totals = materialize(counts.groupBy(*by).agg(*sum_exprs))
    points = with_running_totals(
        counts,
        "fit",
        compute_range_splits(counts, "fit"),
        {"point_no": F.lit(1), "tp": F.col("defaults"), "fp": F.col("others")},
        by,
        descending=True,
    )
    origin = totals.selectExpr("*", "0L AS point_no", "0L AS tp", "0L AS fp")
    return (
        join_group_stats(points, totals, by)
        .unionByName(origin, allowMissingColumns=True)
        .selectExpr(
            *map(quote, by),
            *("point_no", "fit AS threshold", "tp", "fp"),
            "try_divide(tp, all_defaults) AS tpr",
            "try_divide(fp, all_others) AS fpr",
        )
    )


def confusion_matrices(
    scores: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and error rates per threshold.

    ``fit >= threshold`` predicts a default. Rows are aggregated once by the number of thresholds
    they meet, so only the counts are exploded per threshold.
    """
    sorted_thresholds = sorted(thresholds)
    return (
        _class_counts(
            scores.withColumn("reached", left_closed_bin("fit", sorted_thresholds)),
            by,
            "reached",
        )
        .selectExpr(
            "*",
            f"posexplode({double_array_literal(sorted_thresholds)}) AS (place, threshold)",
        )
        .groupBy(*by, "threshold")
        .agg(
            F.expr("sum(IF(reached <= place, others, 0)) AS tn"),
            F.expr("sum(IF(reached > place, others, 0)) AS fp"),
            F.expr("sum(IF(reached <= place, defaults, 0)) AS fn"),
            F.expr("sum(IF(reached > place, defaults, 0)) AS tp"),
        )
        .selectExpr(
            "*",
            "try_divide(tn, tn + fp) AS tnr",
            "try_divide(fp, tn + fp) AS fpr",
            "try_divide(tp, tp + fn) AS tpr",
            "try_divide(fn, tp + fn) AS fnr",
            "try_divide(fp, tp + fp) AS fdr",
            "try_divide(tp, tp + fp) AS tdr",
        )
    )


def class_scores(
    scores: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 per class, plus their ``macro`` and ``weighted`` averages.

    A metric with a zero denominator is reported as 0.
    """
    ratios_by_metric = {
        "precision": ("tn, tn + fn", "tp, tp + fp"),
        "recall": ("tn, tn + fp", "tp, tp + fn"),
        "f1": ("2 * tn, 2 * tn + fp + fn", "2 * tp, 2 * tp + fp + fn"),
    }
    # Each output row is a weighted average of the two classes; ``mix`` is the weight of class 1.
    labels_sql = """stack(4, '0', tn + fp, 0D, '1', tp + fn, 1D,
                         'macro', n, 0.5D, 'weighted', n, (tp + fn) / n) AS (label, support, mix)"""
    return (
        confusion_matrices(scores, [threshold], by)
        .selectExpr("*", "tn + fp + fn + tp AS n")
        .selectExpr("*", labels_sql)
        .selectExpr(
            *map(quote, by),
            "label",
            "support",
            *(
                f"""(1 - mix) * coalesce(try_divide({class_0_ratio}), 0)
                    + mix * coalesce(try_divide({class_1_ratio}), 0) AS {name}_score"""
                for name, (class_0_ratio, class_1_ratio) in ratios_by_metric.items()
            ),
            "(tn + tp) / n AS accuracy",
        )
    )


def _class_count_exprs() -> tuple[Column, Column]:
    return F.expr("count_if(outcome = 1) AS defaults"), F.expr(
        "count_if(outcome = 0) AS others"
    )


def _class_counts(
    scores: DataFrame, by: Sequence[str], *extra_group_cols: str
) -> DataFrame:
    return scores.groupBy(*by, *extra_group_cols).agg(*_class_count_exprs())


def auc_from_bands(
    bands: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the AUC from ordered score bands.

    Each band has class counts (``defaults`` and ``others``) and the number of concordant pairs
    within it (``wins``), with ties counting as 0.5.
    """
    cumulative_non_defaults = F.sum("others").over(
        Window.partitionBy(*by).orderBy("band")
    )
    return (
        bands.withColumn("lower", cumulative_non_defaults - F.col("others"))
        .groupBy(*by)
        .agg(
            F.expr("sum(defaults + others) AS n"),
            F.expr("sum(defaults) AS defaults"),
            F.expr(
                f"try_divide(sum(wins + double(defaults) * lower), {_PAIR_COUNT_SQL}) AS auc"
            ),
            *extra_aggs,
        )
    )
