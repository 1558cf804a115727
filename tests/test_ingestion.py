"""Tests for loan tape ingestion, update merging and the sorted export. The tapes are synthetic,
and many of their lines are deliberately malformed."""

import csv
import gzip
import math
import re
from decimal import Decimal

import pandas as pd
import pytest

from loanlens.plans import ingestion
from loanlens.runtime import create_local_df
from loanlens.sources import files
from loanlens.sources.committed import CommittedTable
from loanlens.sources.ledger import TapeLedger
from loanlens.sources.schemas import PANEL_COLUMNS
from loanlens.sources.tapes import validate_lines
from loanlens.sources.versioned import VersionedTable
from tests.books import add_file, read_pandas_table
from tests.support import assert_same_rows, to_pandas, settings, stop_at_commit

HEADER = ' ID ,"Time",note,LTV_time,state_orig_time,default_time'
INVALID_NUMERIC_VALUES = (
    "inf",
    "NAN",
    "1e999",
    "1..2",
    "7%",
    "1d",
    "0x1p3",
    '"1,5"',
    "e5",
    "\t1",
    "-",
)

CSV_LINE_CASES = [
    ("1,2,,80.5,CA,0", (1, 2, 80.5, "CA", 0)),
    ('" 1 ",37.0,"a, ""b"", c", 8.05e1 , " ca" ,1.000', (1, 37, 80.5, "ca", 1)),
    ('9223372036854775807,3.7e1,x,.5,"N""Y",', (2**63 - 1, 37, 0.5, 'N"Y', None)),
    ("9007199254740993.0,-1500e-2,x,5.,nan,NA", (2**53 + 1, -15, 5.0, None, None)),
    ('+1,0e999999999999,x,1e-999,"",NULL', (1, 0, 0.0, None, None)),
    ("1,NaN,x,-0.0,null,-0", (1, None, 0.0, "null", 0)),
    (f'1,2,"{"long, ""very"" " * 9000}",3,Ñ,0', (1, 2, 3.0, "Ñ", 0)),
    ("", "skipped"),
    ("    ", "skipped"),
    ('1,2,x,3,"CA,0', "open quote"),
    ("1,2,x,3,CA", "field count differs from header"),
    ("1,2,x,3,CA,0,", "field count differs from header"),
    ("NA,2,x,3,CA,0", "missing id"),
    (HEADER, "invalid bigint in id"),
    ("9223372036854775808,2,x,3,CA,0", "invalid bigint in id"),
    ("1e19,2,x,3,CA,0", "invalid bigint in id"),
    ("1e999999999,2,x,3,CA,0", "invalid bigint in id"),
    ("1,2.5,x,3,CA,0", "invalid bigint in obs_time"),
    ("1,2.0000000000000000000000001,x,3,CA,0", "invalid bigint in obs_time"),
    ("1,25e-1,x,3,CA,0", "invalid bigint in obs_time"),
    ("1,1e-999999999,x,3,CA,0", "invalid bigint in obs_time"),
    ("1,.,x,3,CA,0", "invalid bigint in obs_time"),
    ("1,\t2,x,3,CA,0", "invalid bigint in obs_time"),
    ("1,2,x,3,CA,2147483648", "invalid int in default_time"),
    ("1,2,x,3,CA,2", "default_time is not 0 or 1"),
    *(
        (f"1,2,x,{number},CA,0", "invalid double in ltv_time")
        for number in INVALID_NUMERIC_VALUES
    ),
]


def parse_valid_rows(lines: list[str]) -> list[dict]:
    """Parse one file with the standard library's CSV reader and return its valid rows."""

    def parse_value(text: str, dtype: str):
        if text in ("", "NA", "NaN", "nan", "NULL"):
            return None
        if dtype == "string":
            return text
        if not re.fullmatch(r"[-+.\deE]+", text) or not math.isfinite(float(text)):
            raise ValueError(text)
        if dtype == "double":
            return float(text)
        integer = int(Decimal(text))
        if integer != Decimal(text) or abs(integer) >= 2 ** (
            31 if dtype == "int" else 63
        ):
            raise ValueError(text)
        return integer

    header = [
        "obs_time" if name == "time" else name for name in lines[0].lower().split(",")
    ]
    rows = []
    for line in lines[1:]:
        try:
            fields = dict(
                zip(header, next(csv.reader([line], strict=True)), strict=True)
            )
            row = {
                c: parse_value(fields.get(c, "").strip(" "), t)
                for c, t in PANEL_COLUMNS.items()
            }
        except (ValueError, csv.Error):
            continue
        if row["id"] is not None and row["default_time"] in (0, 1, None):
            rows.append(row)
    return rows


def group_lines_by_file(book: str) -> dict[int, list[str]]:
    lines = read_pandas_table(book, "tape_lines").sort_values("line_no")
    return lines.groupby("file_id").line_text.agg(list).to_dict()


def test_tape_ingestion_matches_stdlib_csv_reader(spark, regular_book, tmp_path):
    tapes = group_lines_by_file(regular_book)
    expected = [
        {"file_id": i, **row}
        for i, lines in tapes.items()
        for row in parse_valid_rows(lines)
    ]
    loaded_df = ingestion.load_loan_tape(spark, regular_book, tmp_path)
    assert_same_rows(loaded_df, pd.DataFrame(expected), rtol=0, atol=0)
    ledger = TapeLedger.open(spark, f"{tmp_path}/tapes")
    assert ledger.read().count() == sum(map(len, tapes.values()))
    quarantined = to_pandas(ledger.read(["bad"]))[
        ["file_id", "line_no", "reason", "line_text"]
    ]
    assert len(quarantined) and quarantined.notna().all(axis=None)


def test_validate_lines_handles_valid_and_malformed_input(spark):
    lines = [HEADER, *(line for line, _ in CSV_LINE_CASES)]
    rows = [(1, "a", line_no, text) for line_no, text in enumerate(lines, start=1)]
    rows.append((2, "b", 2, CSV_LINE_CASES[0][0]))
    schema = "file_id long, file_name string, line_no long, line_text string"
    lines_df = create_local_df(spark, rows, schema)
    actual = [
        (
            (row.id, row.obs_time, row.ltv_time, row.state_orig_time, row.default_time)
            if row.status == "good"
            else row.reason or row.status
        )
        for row in validate_lines(lines_df).orderBy("file_id", "line_no").collect()
    ]
    assert actual == [
        "header",
        *(expected for _, expected in CSV_LINE_CASES),
        "file has no header",
    ]


def test_directory_ingestion_recovers_from_failure_and_is_idempotent(
    spark, small_book, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "store"
    input_dir.mkdir()
    tapes = {
        f"tape {i}.csv": lines for i, lines in group_lines_by_file(small_book).items()
    }
    late_lines = tapes.popitem()[1]
    for name, lines in tapes.items():
        (input_dir / name).write_text("\r\n".join(lines) + "\r\n", encoding="utf-8-sig")

    def load():
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            return ingestion.load_loan_tape(spark, "", output_dir, str(input_dir)).drop(
                "file_id"
            )

    with stop_at_commit(1):
        load()
    assert load().count() == sum(
        len(parse_valid_rows(lines)) for lines in tapes.values()
    )
    tapes["late.csv.gz"] = late_lines
    (input_dir / "late.csv.gz").write_bytes(
        gzip.compress("\n".join(late_lines).encode() + b"\n")
    )
    load()
    assert_same_rows(
        load(), ingestion.load_loan_tape(spark, small_book).drop("file_id")
    )
    for row in TapeLedger.open(spark, f"{output_dir}/tapes").read(["bad"]).collect():
        assert tapes[row.file_name][row.line_no - 1] == row.line_text


def test_modified_tape_is_reloaded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingestion, "FILES_PER_COMMIT", 1)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "steady.csv").write_text("id,time\n9,1\n")
    for ids in ([1, 2], [1, 3, 3, 4]):
        (input_dir / "tape [1] {a,b} 5%.csv").write_text(
            "\n".join(["id", *map(str, ids)])
        )
        loaded_df = ingestion.load_loan_tape(
            spark, "", tmp_path / "store", str(input_dir)
        )
        assert sorted(to_pandas(loaded_df).id) == [*ids, 9]
    assert TapeLedger.open(spark, f"{tmp_path}/store/tapes").commits() == 3


def test_modified_lines_are_reloaded_even_when_reverted(spark, tmp_path):
    for run, loan_id in enumerate([1, 2, 1]):
        lines = pd.DataFrame(
            {"file_id": 7, "line_no": [1, 2], "line_text": ["id", str(loan_id)]}
        )
        book = add_file(tmp_path / str(run), "tape_lines", lines)
        loaded_df = ingestion.load_loan_tape(spark, book, tmp_path / "store")
        assert to_pandas(loaded_df).id.tolist() == [loan_id]


def test_small_batch_writes_only_changed_rows_until_compaction(
    spark, small_book, tmp_path
):
    def count_written_rows() -> int:
        return sum(
            len(pd.read_parquet(f)) for f in (output_dir / "panel").rglob("*.parquet")
        )

    output_dir = tmp_path / "store"
    before = to_pandas(ingestion.merge_panel_updates(spark, small_book, output_dir))
    batch = before.groupby("obs_time").head(1).assign(ltv_time=-1.0, update_id=10**9)
    batch["received_at"] = pd.Timestamp("2100-01-01", tz="UTC")
    book = add_file(tmp_path / "batch", "panel_updates", batch)
    merged = to_pandas(ingestion.merge_panel_updates(spark, book, output_dir))
    assert count_written_rows() == len(before) + len(batch)
    assert (
        len(merged) == len(before) and (merged.ltv_time == -1).sum() == len(batch) == 60
    )

    assert_same_rows(
        ingestion.merge_panel_updates(spark, book, output_dir, compact=True), merged
    )
    assert VersionedTable.open(spark, f"{output_dir}/panel").pending_batches() == 0


def test_merge_handles_out_of_order_updates_and_retries(spark, small_book, tmp_path):
    panel = read_pandas_table(small_book)
    updates = read_pandas_table(small_book, "panel_updates")
    newest_first = updates.sort_values("received_at", ascending=False)
    batch_dirs = []
    for i, batch in enumerate((newest_first[:40], newest_first[40:])):
        add_file(tmp_path / str(i), "loan_panel", panel)
        batch_dirs.append(add_file(tmp_path / str(i), "panel_updates", batch))

    output_dir = tmp_path / "store"
    for batch_dir in batch_dirs:
        with stop_at_commit(2):
            ingestion.merge_panel_updates(spark, batch_dir, output_dir)
        ingestion.merge_panel_updates(spark, batch_dir, output_dir)
    merged_df = ingestion.merge_panel_updates(spark, batch_dirs[0], output_dir)
    assert_same_rows(
        merged_df, ingestion.merge_panel_updates(spark, small_book), rtol=0, atol=0
    )
    null_period_count = panel.obs_time.isna().sum() + updates.obs_time.isna().sum()
    assert (
        CommittedTable.open(spark, f"{output_dir}/quarantine").read().count()
        == null_period_count
        > 0
    )


def test_exported_files_are_globally_sorted(spark, awkward_book, tmp_path):
    ingestion.sorted_panel_export(spark, awkward_book, tmp_path)
    parts = [
        pd.read_parquet(path) for path in sorted((tmp_path / "panel").glob("*.parquet"))
    ]
    exported = pd.concat(parts, ignore_index=True)
    assert exported.columns.tolist() == ["row_no", *PANEL_COLUMNS]
    assert exported.row_no.tolist() == list(range(len(exported)))
    assert exported.sort_values(
        ["id", "obs_time", "row_no"]
    ).index.is_monotonic_increasing
    assert max(map(len, parts)) < len(exported) / 3
    assert_same_rows(pd.read_parquet(tmp_path / "preview"), exported.head())


def test_existing_output_is_not_overwritten(spark, small_book, tmp_path):
    ingestion.sorted_panel_export(spark, small_book, tmp_path)
    with pytest.raises(Exception, match="already exists"):
        ingestion.sorted_panel_export(spark, small_book, tmp_path)
    files.write_text(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        files.write_text(spark, f"{tmp_path}/note", "second")
