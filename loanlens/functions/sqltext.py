"""SQL string builders for expressions over many columns or fitted constants."""

import math
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float | None]) -> str:
    """Build a SQL array literal of doubles."""
    return f"CAST(array({', '.join(map(number, values))}) AS ARRAY<DOUBLE>)"


def integers(values: Iterable[int]) -> str:
    """Build a bigint array literal that is cheap to plan at any length. Input must be non-empty."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<BIGINT>)"


def all_not_null(*col_names: str) -> str:
    """Build a predicate that no column is null. Unlike ``dropna``, it supports filter pushdown."""
    return " AND ".join(f"{quote(name)} IS NOT NULL" for name in col_names) or "true"


def columns_as_double_array(col_names: Iterable[str]) -> str:
    """Build SQL that combines the columns into an array of doubles."""
    return f"array({', '.join(f'double({quote(name)})' for name in col_names)})"
