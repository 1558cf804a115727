"""Test helpers for running jobs, injecting failures and comparing results."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from loanlens.catalog import Job, discover_jobs
from loanlens.sources import files
from loanlens.sources.schemas import TABLE_COLUMNS


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stop_at_commit(number: int):
    """Interrupt the enclosed job at its ``number``-th commit, after the data is written."""
    original_write_text = files.write_text
    call_counter = count(1)

    def write_or_interrupt(*args):
        if next(call_counter) == number:
            raise InterruptedError("stopped on purpose")
        original_write_text(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(files, "write_text", write_or_interrupt)
        yield


class Runs:
    """Cache job results for one loan book, running each job once with default options.

    Query planning dominates runtime on small data, so the first request for a job runs all
    jobs in its module concurrently.
    """

    def __init__(self, spark, book: str, root: Path):
        self.spark = spark
        self.book = book
        self.root = root
        self.finished: dict[Job, Future] = {}

    def table(self, job: Job) -> pa.Table:
        if job not in self.finished:
            with ThreadPoolExecutor(8) as pool:
                module_jobs = discover_jobs(inspect.getmodule(job)).values()
                self.finished |= {
                    module_job: pool.submit(self._run, module_job)
                    for module_job in module_jobs
                }
        return self.finished[job].result()

    def rows(self, job: Job) -> pd.DataFrame:
        return self.table(job).to_pandas()

    def folder(self, job: Job) -> Path:
        self.table(job)
        return self.root / job.__name__

    def _run(self, job: Job) -> pa.Table:
        writes_output = "output_dir" in inspect.signature(job).parameters
        options = {"output_dir": self.root / job.__name__} if writes_output else {}
        return job(self.spark, self.book, **options).toArrow()


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def run_sql(book: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables of a loan book."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(f"{book}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table().to_pandas()


def assert_same_rows(actual, expected, rtol: float = 1e-7, atol: float = 1e-9) -> None:
    """Assert that columns and rows match, including duplicate counts and ignoring row order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    # Sort by exact-match columns first so floating-point error does not reorder rows.
    exact_cols = [
        name
        for name in expected
        if _needs_exact_comparison(expected[name])
        and _needs_exact_comparison(actual[name])
    ]
    sort_cols = exact_cols + [name for name in expected if name not in exact_cols]
    actual, expected = (
        df.sort_values(sort_cols, ignore_index=True) for df in (actual, expected)
    )
    for name in sort_cols:
        if expected[name].dtype == object:
            assert actual[name].tolist() == expected[name].tolist(), name
        else:
            tolerances = (0, 0) if name in exact_cols else (rtol, atol)
            np.testing.assert_allclose(
                actual[name], expected[name], *tolerances, err_msg=name
            )


def assert_report_tables(output_dir, n_rows: int) -> None:
    """Assert that each chart table in a saved validation report accounts for all scored rows."""
    for table in ("real_fit", "fit_histogram", "calibration"):
        assert pd.read_parquet(f"{output_dir}/report/{table}").n.sum() == n_rows, table


def _normalize_for_comparison(df: pd.DataFrame) -> pd.DataFrame:
    def normalize_column(column: pd.Series) -> pd.Series:
        if column.map(lambda value: isinstance(value, str | np.ndarray | list)).any():
            return column.map(lambda value: repr(np.asarray(value).tolist()))
        return column.astype(float)

    return pd.DataFrame({name: normalize_column(df[name]) for name in df})


def _needs_exact_comparison(column: pd.Series) -> bool:
    return column.dtype == object or bool((column.dropna() % 1 == 0).all())
