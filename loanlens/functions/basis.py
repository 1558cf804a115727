"""Feature encodings for non-linear models: binning, polynomials, splines and one-hot encoding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.sqltext import number, quote


def left_closed_bin(col_name: str, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of ascending edges <= the value. Nulls map to bin 0."""
    return F.expr(
        _binary_search_sql([f"{quote(col_name)} >= {number(edge)}" for edge in edges])
    )


def right_closed_bin(col_name: str, inner_edges: Sequence[float]) -> Column:
    """Return the bin index: the number of ascending edges < the value. Nulls stay null."""
    bin_index = _binary_search_sql(
        [f"{quote(col_name)} > {number(edge)}" for edge in inner_edges]
    )
    return F.expr(f"IF({quote(col_name)} IS NULL, NULL, {bin_index})")


def round_to_significant_bits(col_name: str, bits: int) -> Column:
    """Round a column to ``bits`` significant bits using Veltkamp splitting.

    This yields ordered bins of equal relative width at any scale, without scanning the data.
    """
    value = f"double({quote(col_name)})"
    scaled = f"{value} * {number(2 ** (53 - bits) + 1)}"
    return F.expr(f"nanvl({scaled} - ({scaled} - {value}), {value})")


def powers(col_name: str, degree: int) -> dict[str, Column]:
    """Return the polynomial features ``power_1`` to ``power_<degree>``."""
    return {
        f"power_{k}": F.expr(" * ".join([f"double({quote(col_name)})"] * k))
        for k in range(1, degree + 1)
    }


def chebyshev_terms(
    col_name: str, low: float, high: float, degree: int
) -> dict[str, Column]:
    """Return Chebyshev terms of degree 1 to ``degree``, clamping the input to ``low``..``high``.

    They span the same space as raw powers but stay well conditioned at high degrees.
    """
    half_width = (high - low) / 2 or 1.0
    scaled = f"({quote(col_name)} - {number(low)}) / {number(half_width)} - 1"
    angle = f"""acos(CASE WHEN {quote(col_name)} <= {number(low)} THEN -1
                          WHEN {quote(col_name)} >= {number(high)} THEN {1 if high > low else -1}
                          ELSE {scaled} END)"""
    return {
        f"chebyshev_{k}": F.expr(f"cos({k} * {angle})") for k in range(1, degree + 1)
    }


def relative_splines(col_name: str, knots: Sequence[int]) -> dict[str, Column]:
    """Return ``relative_<knot>`` = max(value - knot, 0) for each knot. Nulls map to 0."""
    return {
        f"relative_{knot}": F.expr(f"greatest({quote(col_name)} - {number(knot)}, 0D)")
        for knot in knots
    }


def absolute_splines(col_name: str, knots: Sequence[int]) -> dict[str, Column]:
    """Return ``absolute_<knot>`` = max(value, knot) for each knot. Nulls map to the knot."""
    return {
        f"absolute_{knot}": F.expr(f"greatest({quote(col_name)}, {number(knot)})")
        for knot in knots
    }


def dummies(level: str, n_levels: int, drop_first: bool = True) -> Column:
    """One-hot encode a level index as a 0/1 array, dropping reference level 0 by default.

    A dropped reference level, an unknown level and null are all encoded as all zeros.
    """
    level = f"(int({quote(level)}) + {int(not drop_first)})"
    size = max(n_levels - drop_first, 0)
    return F.expr(f"""IF({level} BETWEEN 1 AND {size},
               concat(array_repeat(0, {level} - 1), array(1), array_repeat(0, {size} - {level})),
               array_repeat(0, {size}))""")


def linear_combination(
    intercept: float | None, slopes: Sequence[float | None], col_names: Sequence[str]
) -> Column:
    """Evaluate a fitted linear predictor. Missing slopes are treated as 0; nulls propagate."""
    terms = [
        f"{number(slope or 0)} * {quote(name)}"
        for slope, name in zip(slopes, col_names)
    ]
    return F.expr(" + ".join([number(intercept), *terms]))


def _binary_search_sql(conditions: Sequence[str], offset: int = 0) -> str:
    """Build SQL that counts true conditions by binary search. True conditions must come first."""
    if not conditions:
        return str(offset)
    mid = len(conditions) // 2
    upper_sql = _binary_search_sql(conditions[mid + 1 :], offset + mid + 1)
    return f"IF({conditions[mid]}, {upper_sql}, {_binary_search_sql(conditions[:mid], offset)})"
