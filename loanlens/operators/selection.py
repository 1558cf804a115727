"""Univariate feature selection for a binary (0/1) target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.distributions import t_two_sided_p_value, zero_if_negligible
from loanlens.functions.sqltext import columns_as_double_array, all_not_null, quote
from loanlens.runtime import create_local_df, materialize


def compare_class_means(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Run pooled-variance t-tests on rows where the target and all features are non-null.

    Returns one row per feature: ``n``, both class means, the absolute ``t_stat``, the equivalent
    one-way ANOVA ``f_stat``, their shared ``p_value``, and ``t_rank`` (1 is the strongest). The
    statistics are null if a class is empty or the within-class variance is zero.
    """
    moments_df = (
        df.filter(all_not_null(target, *features))
        .selectExpr(
            f"{quote(target)} AS label",
            f"posexplode({columns_as_double_array(features)}) AS (slot, x)",
        )
        .groupBy("slot", "label")
        .agg(
            F.count("*"),
            F.avg("x"),
            F.expr("IF(min(x) < max(x), var_pop(x) * count(*), 0)"),
        )
    )
    moments = {(slot, label): stats for slot, label, *stats in moments_df.collect()}
    empty_stats = (0, None, None)
    class_stats_df = create_local_df(
        df.sparkSession,
        [
            (
                name,
                *moments.get((slot, 0), empty_stats),
                *moments.get((slot, 1), empty_stats),
            )
            for slot, name in enumerate(features)
        ],
        "feature string, n0 bigint, mean_non_default double, squares0 double, "
        "n1 bigint, mean_default double, squares1 double",
    )
    rank_window = Window.orderBy(F.desc_nulls_last("f_stat"), "feature")
    return materialize(
        class_stats_df.selectExpr(
            "feature",
            "n0 + n1 AS n",
            "n0 + n1 - 2 AS dof",
            "mean_non_default",
            "mean_default",
            """try_divide(pow(mean_default - mean_non_default, 2) * n0 * n1 * (n0 + n1 - 2),
                          (squares0 + squares1) * (n0 + n1)) AS f_stat""",
        )
        .coalesce(1)
        .withColumn("t_stat", F.sqrt("f_stat"))
        .withColumn("p_value", zero_if_negligible(t_two_sided_p_value("t_stat", "dof")))
        .withColumn("t_rank", F.row_number().over(rank_window))
        .drop("dof")
    )


def select_k_best(
    df: DataFrame, target: str, features: Sequence[str], k: int
) -> DataFrame:
    """Run an F-test per feature and flag the ``k`` largest non-null statistics as ``selected``."""
    return compare_class_means(df, target, features).selectExpr(
        "feature",
        "n",
        "f_stat",
        "p_value",
        f"f_stat IS NOT NULL AND t_rank <= {k} AS selected",
    )
