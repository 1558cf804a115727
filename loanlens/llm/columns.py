"""Column expressions shared by the corpus operators. All run in the JVM, without Python UDFs."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sqltext import quote

SCAN_BLOCK_SIZE = 256


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return F.col(quote(name))


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Hash a document's id and text into a non-null 64-bit key."""
    return F.xxhash64(column(id_col), F.coalesce(column(text_col), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def pin(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    The optimizer inlines projected expressions into the filters and lambdas that use them, where
    they may run once per array element. It never inlines the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each struct field as a top-level column, evaluating the struct once per row."""
    temp_col = temp_column_name()
    struct_df = pin(df, temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once, for use inside a larger expression."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    ``combine`` must be associative, such as sum or max. Appending to an array copies it, so long
    arrays are scanned in blocks, and each block is combined with the aggregate of earlier blocks.
    """

    def scan(items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def apply_block_offsets(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.zip_with(
            blocks,
            F.slice(offsets, 1, F.size(blocks)),
            lambda block, offset: F.transform(
                F.slice(block, 1, F.size(block) - 1),
                lambda value: combine(offset, value),
            ),
        )

    def scan_blocks(items: Column) -> Column:
        n_blocks = F.ceil(F.size(items) / SCAN_BLOCK_SIZE).cast("int")
        return F.transform(
            index_range(n_blocks),
            lambda i: scan(F.slice(items, i * SCAN_BLOCK_SIZE + 1, SCAN_BLOCK_SIZE)),
        )

    return F.flatten(let(let(values, scan_blocks), apply_block_offsets))
