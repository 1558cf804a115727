"""Test the command-line interface."""

import pandas as pd

from loanlens import cli
from loanlens.catalog import JOBS


def test_every_job_appears_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_passed_to_job(spark, small_book, tmp_path):
    bins = '{"ltv_time": 3, "state_orig_time": null}'
    output_args = ["--output-dir", f"{tmp_path}/out", "--result", f"{tmp_path}/result"]
    cli.main(
        [
            "woe_encode",
            small_book,
            "--target",
            "payoff_time",
            "--bins",
            bins,
            *output_args,
        ]
    )
    columns = pd.read_parquet(tmp_path / "result").columns.tolist()
    assert columns == [
        "id",
        "obs_time",
        "payoff_time",
        "ltv_time_woe",
        "state_orig_time_woe",
    ]
    assert "CA" in set(pd.read_parquet(tmp_path / "out" / "bins").level)
