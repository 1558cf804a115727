"""Exact and approximate quantiles computed without collecting a group into a single task.

Spark's ``percentile`` holds every distinct value of a group in one buffer, and
``percentile_approx`` merges the sketches of all input partitions in one task. This module uses
iterative histogram refinement instead: each pass counts the values per cell to locate the target
ranks, and the next pass subdivides only the cells containing them. Only cell counts are shuffled.
Exact quantiles take two passes for millions of rows and about four for trillions; approximate
ones usually take one or two, regardless of size. A cell with a single distinct value is not
subdivided further.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.basis import round_to_significant_bits
from loanlens.functions.sqltext import (
    columns_as_double_array,
    integers,
    number,
    all_not_null,
    quote,
)
from loanlens.operators.joins import join_lookup
from loanlens.runtime import compact, materialize

QuantileProbabilities = Mapping[str, Sequence[float | Fraction]]

QUARTILES = (0.25, 0.5, 0.75)
SUBDIVISIONS = 4096
COARSE_SUBDIVISIONS = 64

# Zero-based ranks bracketing quantile q of n values: the floor and ceiling of q * (n - 1).
_LOWER_RANK = "(q.top * (n - 1) DIV q.bottom)"
_UPPER_RANK = "((q.top * (n - 1) + q.bottom - 1) DIV q.bottom)"


def equal_frequency_probabilities(bins: int) -> list[Fraction]:
    """Return the quantile probabilities 0, 1/bins, ..., 1 for equal-frequency bin edges."""
    return [Fraction(i, bins) for i in range(bins + 1)]


def exact_quantiles(
    df: DataFrame, probs: QuantileProbabilities, by: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated quantiles at the per-column probabilities in ``probs``.

    Returns ``by``, ``feature``, ``n`` and the array ``quantiles``: one row per group and column
    that has values. Nulls, and rows with a null group key, are skipped. Positions use rational
    arithmetic, so a quantile that falls on an observed value equals it exactly.
    """
    lower = f"value_at[{_LOWER_RANK}]"
    upper = f"value_at[{_UPPER_RANK}]"
    interpolated = (
        f"{lower} + (q.top * (n - 1) % q.bottom / q.bottom) * ({upper} - {lower})"
    )
    rank_values_df = _values_at_ranks(df, probs, by, rank_error=0)
    return _ranks_to_quantiles(
        rank_values_df, probs, by, f"IF({lower} = {upper}, {lower}, {interpolated})"
    )


def approximate_quantiles(
    df: DataFrame,
    probs: QuantileProbabilities,
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Like :func:`exact_quantiles`, but return observed values within ``rank_error * n`` ranks.

    The error bound is deterministic, and probabilities 0 and 1 still give the exact min and max.
    """
    rank_values_df = _values_at_ranks(df, probs, by, rank_error)
    return _ranks_to_quantiles(rank_values_df, probs, by, f"value_at[{_LOWER_RANK}]")


def collect_quantiles(
    df: DataFrame, probs: QuantileProbabilities
) -> dict[str, list[float | None]]:
    """Collect exact, ungrouped quantiles to the driver. Empty columns yield ``None`` values."""
    quantiles = {
        row.feature: row.quantiles for row in exact_quantiles(df, probs).collect()
    }
    return {
        name: quantiles.get(name, [None] * len(col_probs))
        for name, col_probs in probs.items()
    }


def _values_at_ranks(
    df: DataFrame, probs: QuantileProbabilities, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Return ``n`` and the rank-to-value map ``value_at`` per group and column index (``slot``)."""
    group_cols = [*by, "slot"]
    # Each group has its own histogram, so use coarser cells when grouping to limit shuffle size.
    bits = 7 if by else 11
    parts = COARSE_SUBDIVISIONS if by and rank_error else SUBDIVISIONS
    columns = dict(enumerate(probs))

    histogram = _build_histogram(
        _unpivot_values(df, columns, by, bits), group_cols, [], "coarse"
    )
    histogram = histogram.withColumn(
        "n", F.sum("size").over(Window.partitionBy(*group_cols))
    )
    resolved_dfs = []
    while True:
        cells = materialize(_find_rank_cells(histogram, group_cols, probs, rank_error))
        resolved_dfs.append(compact(cells).filter("settled"))
        pending_slots = (
            compact(cells).filter("NOT settled").agg(F.collect_set("slot")).first()[0]
        )
        if not pending_slots:
            break
        values = _unpivot_values(
            df, {slot: columns[slot] for slot in pending_slots}, by, bits
        )
        histogram = _refine_histogram(values, cells, group_cols, parts)

    nearest_bound = "IF(2 * (rank - below) < size, low, high)"
    return (
        reduce(DataFrame.unionByName, resolved_dfs)
        .withColumn("rank", F.explode("ranks"))
        .groupBy(*group_cols, "n")
        .agg(
            F.expr(
                f"map_from_entries(collect_list((rank, {nearest_bound}))) AS value_at"
            )
        )
    )


def _ranks_to_quantiles(
    df: DataFrame, probs: QuantileProbabilities, by: Sequence[str], value_sql: str
) -> DataFrame:
    return df.select(
        *by,
        F.lit(list(probs))[F.col("slot")].alias("feature"),
        "n",
        F.expr(
            f"transform({_probabilities_sql(probs)}, q -> {value_sql}) AS quantiles"
        ),
    )


def _unpivot_values(
    df: DataFrame, columns: Mapping[int, str], by: Sequence[str], bits: int
) -> DataFrame:
    """Unpivot to one row per ``value``, with its column index (``slot``) and ``coarse`` cell."""
    slot = F.expr(f"int({integers(columns)}[i]) AS slot")
    return (
        df.filter(all_not_null(*by))
        .selectExpr(
            *map(quote, by),
            f"posexplode({columns_as_double_array(columns.values())}) AS (i, value)",
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .select(
            *by, slot, "value", round_to_significant_bits("value", bits).alias("coarse")
        )
    )


def _probabilities_sql(probs: QuantileProbabilities) -> str:
    """Build SQL for the probabilities of a row's ``slot``, as an array of top/bottom fractions."""

    def array_sql(items: Iterable[str]) -> str:
        return f"array({', '.join(items)})"

    def fraction_sql(prob: float | Fraction) -> str:
        if not 0 <= prob <= 1:
            raise ValueError(f"share {prob} is outside 0..1")
        numerator, denominator = (
            Fraction(prob).limit_denominator(100_000).as_integer_ratio()
        )
        return f"named_struct('top', {numerator}L, 'bottom', {denominator}L)"

    return f"{array_sql(array_sql(map(fraction_sql, col_probs)) for col_probs in probs.values())}[slot]"


def _build_histogram(
    values: DataFrame,
    partition_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    cell_col: str,
) -> DataFrame:
    """Compute each cell's count, min, max and the cumulative count of lower cells in its group."""
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(cell_col)
    )
    return (
        values.groupBy(*partition_cols, *passthrough_cols, cell_col)
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .withColumn("below", cumulative_count - F.col("size"))
    )


def _find_rank_cells(
    histogram: DataFrame,
    group_cols: Sequence[str],
    probs: QuantileProbabilities,
    rank_error: float,
) -> DataFrame:
    """Return the histogram cells that contain target ranks, along with those ranks.

    A cell is ``settled`` if its min or max is within the rank tolerance for each target rank.
    """
    target_ranks = (
        f"flatten(transform(shares, q -> array({_LOWER_RANK}, {_UPPER_RANK})))"
    )
    within_tolerance = (
        f"least(r - below, below + size - 1 - r) <= {number(rank_error)} * n"
    )
    return (
        histogram.withColumn("shares", F.expr(_probabilities_sql(probs)))
        .filter(
            f"exists(shares, q -> {_UPPER_RANK} >= below AND {_LOWER_RANK} < below + size)"
        )
        .selectExpr(
            *map(quote, group_cols),
            *("coarse", "n", "below", "size", "low", "high"),
            f"array_distinct(filter({target_ranks}, r -> r >= below AND r < below + size)) AS ranks",
            f"low = high OR forall(ranks, r -> {within_tolerance}) AS settled",
        )
    )


def _refine_histogram(
    values: DataFrame, cells: DataFrame, group_cols: Sequence[str], parts: int
) -> DataFrame:
    """Subdivide unresolved cells. Low-count cells are split into one cell per distinct value."""
    fine_cell_sql = f"IF(size <= {8 * parts}, value, floor((value - low) / (high - low) * {parts})) AS fine"
    unresolved_df = (
        join_lookup(values, cells, [*group_cols, "coarse"])
        .filter("NOT settled AND value BETWEEN low AND high")
        .selectExpr(
            *map(quote, group_cols),
            "coarse",
            "n",
            "below AS start",
            "value",
            fine_cell_sql,
        )
    )
    histogram = _build_histogram(
        unresolved_df, [*group_cols, "start"], ["coarse", "n"], "fine"
    )
    return histogram.withColumn("below", F.expr("start + below"))
