"""Descriptive statistics and data profiling for DataFrames."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.basis import left_closed_bin
from loanlens.functions.sqltext import columns_as_double_array, all_not_null, quote
from loanlens.operators.quantiles import QUARTILES, exact_quantiles
from loanlens.runtime import create_local_df, run_concurrently

# Spark skips whole-stage codegen above 100 aggregation buffer fields; each column needs five.
_COLUMNS_PER_SCAN = 16


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return the ordinal position, data type, and null and non-null counts of each column."""
    total, *counts = df.selectExpr(
        "count(*)", *(f"count({quote(c)})" for c in df.columns)
    ).first()
    return create_local_df(
        df.sparkSession,
        [
            (name, ordinal, dtype, total, count, total - count)
            for ordinal, ((name, dtype), count) in enumerate(zip(df.dtypes, counts))
        ],
        "column_name string, ordinal int, data_type string, "
        "n_rows bigint, n_present bigint, n_missing bigint",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    moment_dfs = [
        df.selectExpr(
            *(
                f"array(avg({c}), stddev_samp({c}))"
                for c in map(quote, columns[i : i + _COLUMNS_PER_SCAN])
            )
        )
        for i in range(0, len(columns), _COLUMNS_PER_SCAN)
    ]
    quantile_rows, *moments = run_concurrently(
        df.sparkSession,
        lambda: exact_quantiles(
            df, dict.fromkeys(columns, (0, *QUARTILES, 1))
        ).collect(),
        *(moment_df.first for moment_df in moment_dfs),
    )
    stats_by_feature = {row.feature: (row.n, row.quantiles) for row in quantile_rows}
    rows = []
    for name, (mean, stddev) in zip(columns, chain(*moments)):
        n, quantiles = stats_by_feature.get(name, (0, [None] * 5))
        rows.append((name, n, mean, stddev, *quantiles))
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, n bigint, mean_value double, std_dev double, min_value double, "
        "p25 double, p50 double, p75 double, max_value double",
    )


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return two-way counts ``n``, with values cast to strings and marginal totals as ``All``."""
    counts_df = df.filter(all_not_null(row, column)).groupBy(row, column).count()
    return (
        counts_df.cube(row, column)
        .agg(F.sum("count").alias("n"))
        .selectExpr(
            *(
                f"coalesce(string({name}), 'All') AS {name}"
                for name in map(quote, (row, column))
            ),
            "n",
        )
    )


def rates_by_dimension(
    df: DataFrame, target: str, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute the rate of a 0/1 ``target`` per bucket of each dimension in a single scan."""
    return (
        df.filter(all_not_null(target))
        .select(target, *(expr.alias(name) for name, expr in dimensions.items()))
        .unpivot(target, list(dimensions), "dimension", "bucket")
        .filter(all_not_null("bucket"))
        .groupBy("dimension", "bucket")
        .agg(F.count("*").alias("n"), F.sum(target).alias("defaults"))
        .withColumn("default_rate", F.expr("defaults / n"))
    )


def profile_bands(
    df: DataFrame, target: str, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return the row count, mean value and mean ``target`` for each feature's fixed bands."""
    bands = F.array(
        *(left_closed_bin(name, band_edges) for name, band_edges in edges.items())
    )
    return (
        df.select(
            target,
            F.expr(f"{columns_as_double_array(edges)} AS values"),
            F.posexplode(bands),
        )
        .selectExpr(quote(target), "pos AS slot", "col AS band", "values[pos] AS value")
        .groupBy("slot", "band")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(*) - count(value) AS n_missing"),
            F.expr("avg(value) AS mean_value"),
            F.avg(target).alias("default_rate"),
        )
        .select(F.lit(list(edges))[F.col("slot")].alias("feature"), "*")
        .drop("slot")
    )
