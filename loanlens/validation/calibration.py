"""Calibration metrics and tests, and recalibration of predictions to a target rate."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.basis import left_closed_bin
from loanlens.functions.distributions import (
    beta_cdf,
    beta_density,
    binomial_upper_tail,
    chi_square_tail,
    zero_if_negligible,
)
from loanlens.functions.scalars import log_odds, logistic
from loanlens.functions.sqltext import number, double_array_literal, all_not_null, quote
from loanlens.operators.joins import join_group_stats
from loanlens.operators.ordering import explode_range
from loanlens.operators.quantiles import equal_frequency_probabilities, exact_quantiles


def real_fit(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count, mean prediction and mean outcome per group, excluding null group keys."""
    return (
        scores.filter(all_not_null(*by))
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(fit) AS mean_fit"),
            F.expr("avg(outcome) AS mean_outcome"),
        )
    )


def quantile_calibration(
    scores: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute :func:`real_fit` per quantile bin of ``fit``.

    Bins are right-closed, with edges at each group's exact quantiles. Duplicate edges are dropped,
    so tied scores share a bin and a group with a constant prediction has no bins.
    """
    edges = exact_quantiles(
        scores, {"fit": equal_frequency_probabilities(bins)}, by
    ).select(*by, F.array_distinct("quantiles").alias("edges"))
    bin_index_sql = " + ".join(
        ["0", *(f"IF(get(edges, {i}) < fit, 1, 0)" for i in range(1, bins))]
    )
    binned_df = (
        join_group_stats(scores, edges, by)
        .filter("size(edges) > 1")
        .withColumn("bin", F.expr(bin_index_sql))
    )
    return real_fit(binned_df, [*by, "bin"])


def uniform_calibration(
    scores: DataFrame, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compute :func:`real_fit` in left-closed, equal-width bins over [0, 1].

    Out-of-range predictions are assigned to the first or last bin.
    """
    edges = [i / bins for i in range(1, bins)]
    return real_fit(
        scores.withColumn("bin", left_closed_bin("fit", edges)), [*by, "bin"]
    )


def hosmer_lemeshow_test(
    scores: DataFrame, by: Sequence[str] = (), bins: int = 10, lost_dof: int = 1
) -> DataFrame:
    """Run the Hosmer-Lemeshow test over quantile bins. Use ``lost_dof=2`` for in-sample scores."""
    chi_square_term = (
        "try_divide(n * pow(mean_outcome - mean_fit, 2), mean_fit * (1 - mean_fit))"
    )
    return (
        quantile_calibration(scores, by, bins)
        .groupBy(*by)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("int(count(*)) AS n_bins"),
            F.expr(f"int(count(*)) - {lost_dof} AS dof"),
            F.expr(
                f"IF(every(mean_fit > 0 AND mean_fit < 1), sum({chi_square_term}), NULL) AS statistic"
            ),
        )
        .withColumn("p_value", zero_if_negligible(chi_square_tail("statistic", "dof")))
    )


def fit_density(scores: DataFrame, by: Sequence[str] = (), bins: int = 20) -> DataFrame:
    """Compute a density histogram of ``fit`` with equal-width bins over each group's range."""
    predictions = scores.filter(all_not_null("fit", *by)).select(*by, "fit")
    ranges = predictions.groupBy(*by).agg(*histogram_range("min(fit)", "max(fit)"))
    counts = (
        join_group_stats(predictions, ranges, by)
        .groupBy(*by, "low", "high", histogram_bin(bins))
        .count()
    )
    return density_table(counts, by, bins)


def histogram_range(min_sql: str, max_sql: str) -> tuple[Column, Column]:
    """Return the ``low`` and ``high`` histogram bounds, using a width of 1 if min equals max."""
    margin = f"IF({min_sql} = {max_sql}, 0.5D, 0)"
    return F.expr(f"{min_sql} - {margin} AS low"), F.expr(
        f"{max_sql} + {margin} AS high"
    )


def histogram_bin(bins: int) -> Column:
    """Return the equal-width ``bin`` index of ``fit`` between ``low`` and ``high``.

    The last bin includes ``high``.
    """
    bin_index_sql = f"floor(try_divide({bins} * (fit - low), high - low))"
    return F.expr(f"int(least({bins - 1}, {bin_index_sql})) AS bin")


def density_table(counts: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Expand the ``count`` of non-empty bins into a full histogram per group, with edges and density."""
    return (
        counts.groupBy(*by, "low", "high")
        .agg(
            F.expr("map_from_entries(collect_list((bin, count))) AS counts"),
            F.expr("sum(count) AS total"),
        )
        .selectExpr(
            "*",
            f"(high - low) / {bins} AS width",
            f"explode(sequence(0, {bins - 1})) bin",
        )
        .selectExpr(
            *map(quote, by),
            "bin",
            "low + bin * width AS bin_low",
            "low + (bin + 1) * width AS bin_high",
            "coalesce(counts[bin], 0) AS n",
            "try_divide(coalesce(counts[bin], 0), width) / total AS density",
        )
    )


def critical_count(n: str, p: str, confidence: float = 0.99) -> Column:
    """Return the upper critical default count for ``n`` loans with default probability ``p``.

    Uses the normal approximation to the binomial distribution.
    """
    z = number(NormalDist().inv_cdf(confidence))
    n = quote(n)
    p = quote(p)
    return F.expr(
        f"IF({p} BETWEEN 0 AND 1, {n} * {p} + {z} * sqrt({n} * {p} * (1 - {p})), NULL)"
    )


def jeffreys_p(defaults: str, n: str, p: str) -> Column:
    """Return the posterior probability, under Jeffreys' prior, that the true rate is at most ``p``."""
    return beta_cdf(p, *_jeffreys_shapes(defaults, n))


def binomial_tests(
    scores: DataFrame, by: Sequence[str] = (), confidence: float = 0.99
) -> DataFrame:
    """Run one-sided tests of whether the default rate exceeds the mean predicted probability.

    Critical values and p-values are null for groups with any prediction outside [0, 1].
    """
    group_stats = scores.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(outcome = 1) AS defaults"),
        F.expr("avg(fit) AS mean_fit"),
        F.expr("every(fit BETWEEN 0 AND 1) AS valid"),
    )
    critical_value = critical_count("n", "mean_fit", confidence)
    metrics = {
        "critical_count": critical_value,
        "critical_rate": F.try_divide(critical_value, "n"),
        "binomial_p": zero_if_negligible(
            binomial_upper_tail("defaults", "n", "mean_fit")
        ),
        "jeffreys_p": zero_if_negligible(jeffreys_p("defaults", "n", "mean_fit")),
    }
    is_valid = F.col("valid")
    return group_stats.withColumns(
        {name: F.when(is_valid, expr) for name, expr in metrics.items()}
    ).drop("valid")


def jeffreys_densities(
    test_results: DataFrame, by: Sequence[str] = (), points: int = 50
) -> DataFrame:
    """Evaluate the prior and posterior densities of each group's rate on an evenly spaced grid."""
    rates = double_array_literal(i / (points - 1) for i in range(points))
    return test_results.selectExpr("*", f"explode({rates}) AS rate").select(
        *by,
        "rate",
        beta_density("rate", F.lit(0.5), F.lit(0.5)).alias("prior_density"),
        beta_density("rate", *_jeffreys_shapes("defaults", "n")).alias(
            "posterior_density"
        ),
    )


def default_count_table(grades: DataFrame, n: str, p: str) -> DataFrame:
    """Explode to one row per ``default_count`` below ``n``, with binomial ``cdf`` and ``upper_tail``.

    Where Bernstein's inequality bounds a tail below 1e-17, the probabilities are effectively 0 or 1
    in double precision, so the incomplete beta function is needed for only about sqrt(n) of the
    n counts.
    """
    n_sql, p_sql = quote(n), quote(p)
    is_below_mean = f"default_count < {n_sql} * {p_sql}"
    max_deviation = f"27 + sqrt(80 * {n_sql} * {p_sql} * (1 - {p_sql}))"
    # Compute the tail away from the mean directly to preserve precision for small probabilities.
    tail_probability = beta_cdf(
        F.expr(f"IF({is_below_mean}, 1 - {p_sql}, {p_sql})"),
        F.expr(f"IF({is_below_mean}, {n_sql} - default_count, default_count + 1)"),
        F.expr(f"IF({is_below_mean}, default_count + 1, {n_sql} - default_count)"),
    )
    is_within_bound = F.expr(
        f"abs(default_count - {n_sql} * {p_sql}) <= {max_deviation}"
    )
    return (
        explode_range(grades, n, "default_count")
        .withColumn("tail", F.when(is_within_bound, tail_probability).otherwise(0.0))
        .withColumns(
            {
                "cdf": zero_if_negligible(
                    F.expr(f"IF({is_below_mean}, tail, 1 - tail)")
                ),
                "upper_tail": zero_if_negligible(
                    F.expr(f"IF({is_below_mean}, 1 - tail, tail)")
                ),
            }
        )
        .drop("tail")
    )


def recalibrate(
    scores: DataFrame, target_rate: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``fit_target`` by shifting the log-odds of ``fit`` from the observed to the target rate.

    Rows with a null outcome are also shifted. Predictions of exactly 0 or 1 are unchanged. The
    result is null for predictions outside [0, 1] and for groups with only one observed class.
    """
    scored_df = scores.filter(all_not_null("fit"))
    shift = math.log(target_rate / (1 - target_rate)) - log_odds(F.avg("outcome"))
    shifts_df = scored_df.groupBy(*by).agg(shift.alias("_shift"))
    recalibrated_fit = F.when(
        F.expr("_shift IS NOT NULL AND fit IN (0, 1)"), F.col("fit")
    ).otherwise(logistic(log_odds("fit") + F.col("_shift")))
    return join_group_stats(scored_df, shifts_df, by).select(
        *scores.columns, recalibrated_fit.alias("fit_target")
    )


def _jeffreys_shapes(defaults: str, n: str) -> tuple[Column, Column]:
    return F.expr(f"{quote(defaults)} + 0.5D"), F.expr(
        f"{quote(n)} - {quote(defaults)} + 0.5D"
    )
