"""Parse CSV loan tapes into typed panel rows, with a reason for every rejected line.

Spark's CSV reader assumes the same column order for all files and is too permissive: each tape
has its own header, and every line must be accounted for. Lines are therefore parsed and
validated with SQL expressions.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.joins import join_lookup
from loanlens.runtime import checkpoint
from loanlens.sources.schemas import PANEL_COLUMNS

# Strings that represent a missing value in a tape.
NULL_MARKERS = ("", "NA", "NaN", "nan", "NULL")

# Fields are processed as one array per data type to keep the query plan small.
_COLUMNS_BY_KIND = {
    dtype: [name for name in PANEL_COLUMNS if PANEL_COLUMNS[name] == dtype]
    for dtype in ("bigint", "int", "double", "string")
}

_FILE_ID = "xxhash64(_metadata.file_name) AS file_id"
_FILE_VERSION = (
    "xxhash64(_metadata.file_size, _metadata.file_modification_time) AS file_version"
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_INTEGER_PATTERN = r"^[+-]?\d++(?:\.0*+)?\z"


def list_tape_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``file_id`` and ``file_version`` of each non-empty file in ``folder``.

    The ID is a hash of the file name; the version is a hash of its size and modification time.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    return files_df.selectExpr("path", _FILE_ID, _FILE_VERSION)


def read_tape_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files as raw lines with per-file line numbers.

    Large files are read in splits, so a line's number is its position within its split plus the
    line count of all preceding splits.
    """
    lines = checkpoint(
        spark.read.text(
            [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        ).selectExpr(
            _FILE_ID,
            _FILE_VERSION,
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    split_offsets = (
        lines.groupBy("file_id", "split_start")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .withColumn("shift", F.sum("lines").over(file_window) - F.col("last_place"))
    )
    return join_lookup(lines, split_offsets, ["file_id", "split_start"]).selectExpr(
        "file_id", "file_version", "file_name", "place + shift AS line_no", "line_text"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Classify each line as ``header``, ``skipped``, ``bad`` or ``good``.

    Good lines have the typed panel columns; bad lines keep their raw text and the first
    rejection reason. All input columns except ``line_text`` are passed through unchanged.
    """
    passthrough_cols = lines.drop("line_text").columns
    null_markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    text_exprs = (
        f"""transform(transform({dtype}_places, place -> trim(get(fields, place))),
                      field -> IF(field IN ({null_markers_sql}), NULL, field)) AS {dtype}_texts"""
        for dtype in _COLUMNS_BY_KIND
    )
    value_exprs = (
        f"transform({dtype}_texts, text -> {_cast_field_sql('text', dtype)}) AS {dtype}_values"
        for dtype in _COLUMNS_BY_KIND
    )
    return (
        join_lookup(lines, _parse_headers(lines), ["file_id"], "left")
        .selectExpr("*", f"{_split_fields_sql('line_text')} AS fields")
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr("*", f"{_rejection_reason_sql()} AS reason")
        .selectExpr(
            *passthrough_cols,
            """CASE WHEN line_no = 1 THEN 'header' WHEN trim(line_text) = '' THEN 'skipped'
                    WHEN reason IS NOT NULL THEN 'bad' ELSE 'good' END AS status""",
            "reason",
            "IF(reason IS NOT NULL, line_text, NULL) AS line_text",
            *(
                f"{_column_entry_sql(name, 'values')} AS {name}"
                for name in PANEL_COLUMNS
            ),
        )
    )


def _column_entry_sql(name: str, array_suffix: str) -> str:
    """Build SQL to look up a panel column in the ``texts`` or ``values`` array for its type."""
    dtype = PANEL_COLUMNS[name]
    return f"{dtype}_{array_suffix}[{_COLUMNS_BY_KIND[dtype].index(name)}]"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header field count and the index of each panel column (-1 if absent)."""
    lowercase_sql = (
        f"translate(line_text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    names_sql = f"""transform({_split_fields_sql(lowercase_sql)},
                          name -> IF(trim(name) = 'time', 'obs_time', trim(name))) AS names"""
    index_exprs = (
        f"transform({_column_names_sql(dtype)}, name -> int(array_position(names, name)) - 1) AS {dtype}_places"
        for dtype in _COLUMNS_BY_KIND
    )
    headers = lines.filter("line_no = 1").selectExpr("file_id", names_sql)
    return headers.selectExpr("file_id", "size(names) AS width", *index_exprs)


def _split_fields_sql(line: str) -> str:
    """Build SQL to split a line into unquoted fields, with a fast path for lines without quotes."""
    unquoted = """IF(trim(field) LIKE '"%"',
                     replace(substr(trim(field), 2, length(trim(field)) - 2), '""', '"'), field)"""
    return f"""IF(contains({line}, '"'),
                  transform(regexp_extract_all({line} || ',', r'\\G{_FIELD_PATTERN}'), field -> {unquoted}),
                  split({line}, ','))"""


def _cast_field_sql(text: str, dtype: str) -> str:
    """Build SQL to cast a field to ``dtype``, yielding null for invalid values."""
    if dtype == "string":
        return text
    if dtype == "double":
        value = f"try_cast({text} AS DOUBLE)"
        is_finite = f"abs({value}) < double('inf')"
        return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite}, {value}, NULL)"
    return _parse_integer_sql(text, dtype)


def _parse_integer_sql(text: str, dtype: str) -> str:
    """Build SQL to parse an integer written as ``37``, ``37.0`` or ``3.7e1``.

    Fractional parts are detected from the digits, because casting to double would round long IDs.
    """
    decimal_places = rf"length(rtrim('0', regexp_extract({text}, r'\.(\d*)')))"
    trailing_zeros = rf"length(regexp_extract({text}, r'(0*)[.eE]'))"
    exponent = rf"try_cast(regexp_extract({text}, r'[eE](.*)') AS INT)"
    return rf"""CASE
        WHEN {text} RLIKE r'{_PLAIN_INTEGER_PATTERN}'
            THEN try_cast(substring_index({text}, '.', 1) AS {dtype})
        WHEN NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
        WHEN {text} RLIKE r'^[+-]?[0.]++(?:[eE]|\z)' THEN 0
        WHEN {exponent} >= IF({decimal_places} > 0, {decimal_places}, -{trailing_zeros})
            THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS {dtype})
        END"""


def _rejection_reason_sql() -> str:
    """Build SQL for a line's first rejection reason, yielding null if there is none."""

    def cast_error_sql(dtype: str) -> str:
        failure_flags = f"""zip_with({dtype}_values, {dtype}_texts,
                              (value, text) -> value IS NULL AND text IS NOT NULL)"""
        first_failure_index = f"int(array_position({failure_flags}, true)) - 1"
        return f"'invalid {dtype} in ' || get({_column_names_sql(dtype)}, {first_failure_index})"

    return f"""CASE
        WHEN line_no = 1 OR trim(line_text) = '' THEN NULL
        WHEN width IS NULL THEN 'file has no header'
        WHEN (length(line_text) - length(replace(line_text, '"'))) % 2 = 1 THEN 'open quote'
        WHEN size(fields) != width THEN 'field count differs from header'
        WHEN {_column_entry_sql("id", "texts")} IS NULL THEN 'missing id'
        WHEN {_column_entry_sql("default_time", "values")} NOT IN (0, 1) THEN 'default_time is not 0 or 1'
        ELSE coalesce({cast_error_sql("bigint")}, {cast_error_sql("int")}, {cast_error_sql("double")})
        END"""


def _column_names_sql(dtype: str) -> str:
    """Build a SQL array literal with the names of the panel columns of type ``dtype``."""
    return f"array({', '.join(map(repr, _COLUMNS_BY_KIND[dtype]))})"
