"""Check that streaming results do not depend on arrival order, batch size, failures or restarts."""

import pandas as pd
import pytest

from loanlens.streaming import monitors
from tests import brute_force as brute
from tests.books import add_file, read_pandas_table
from tests.support import assert_same_rows, stop_at_commit


@pytest.mark.parametrize(
    "job, table",
    [
        (monitors.stream_default_rates, "loan_panel"),
        (monitors.stream_score_updates, "panel_updates"),
        (monitors.stream_calibration_monitor, "pd_scores"),
    ],
)
def test_restarts_and_redeliveries(spark, small_book, tmp_path, job, table):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "store"
    if table != "loan_panel":
        add_file(input_dir, "loan_panel", read_pandas_table(small_book))
    shuffled = read_pandas_table(small_book, table).sample(frac=1, random_state=0)

    add_file(input_dir, table, shuffled[0::3])
    job(spark, input_dir, output_dir)

    # Delete the commit log so that Spark replays a micro-batch whose output was already written.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    add_file(input_dir, table, shuffled[1::3])
    add_file(input_dir, table, shuffled[0::2])
    if table != "panel_updates":
        with stop_at_commit(2):
            job(spark, input_dir, output_dir, files_per_batch=1)
    add_file(input_dir, table, shuffled[2::3])

    expected = job(spark, small_book)
    assert_same_rows(job(spark, input_dir, output_dir, files_per_batch=2), expected)
    assert_same_rows(job(spark, input_dir, output_dir), expected)


def test_updates_are_scored_by_the_panel_model(runs, book):
    features = list(monitors.SCORING_FEATURES)
    train = read_pandas_table(book).dropna(subset=["default_time", *features])
    updates: pd.DataFrame = read_pandas_table(book, "panel_updates").drop_duplicates(
        "update_id"
    )
    expected = updates[["update_id", "id", "obs_time"]]
    expected = expected.assign(pd=brute.fit_predict_logit(train, features, updates))
    assert_same_rows(runs.rows(monitors.stream_score_updates), expected)
