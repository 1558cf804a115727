"""Test that every job completes on empty and single-loan books."""

import math

import pandas as pd
import pytest

from loanlens.catalog import JOBS
from loanlens.sources.schemas import TABLE_COLUMNS
from tests.books import add_file, read_pandas_table
from tests.support import Runs


@pytest.fixture(scope="module", params=["empty", "one_row"])
def bare_book(request, small_book, tmp_path_factory) -> str:
    book_dir = tmp_path_factory.mktemp(request.param)
    for name in TABLE_COLUMNS:
        table = read_pandas_table(small_book, name)
        rows = table.loc[[table.notna().sum(axis=1).idxmax()]]
        if name == "loan_panel":
            rows = pd.concat(
                rows.assign(obs_time=t, state_orig_time="CA") for t in (1, 2, 30, 60)
            )
        add_file(
            book_dir,
            name,
            rows.assign(id=1) if request.param == "one_row" else rows[:0],
        )
    return str(book_dir)


@pytest.fixture(scope="module")
def bare_runs(spark, bare_book, tmp_path_factory) -> Runs:
    return Runs(spark, bare_book, tmp_path_factory.mktemp("runs"))


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_finishes_without_nan(bare_runs, job):
    for row in bare_runs.table(job).to_pylist():
        assert not any(
            isinstance(value, float) and math.isnan(value) for value in row.values()
        )
