"""Test data preparation, fitting and backtesting of PD models against brute force."""

import numpy as np
import pandas as pd
import pytest
from loanlens.plans import states
from tests import brute_force as brute
from tests.books import read_pandas_table
from tests.support import assert_same_rows, to_pandas


def test_state_factors(runs, book):
    assert_same_rows(
        runs.rows(states.state_factors),
        brute.build_pd_features(read_pandas_table(book))[0],
    )


def test_state_principal_components_and_explained_variance(runs, book):
    matrix = brute.rate_matrix(read_pandas_table(book).dropna(subset=["default_time"]))
    scores, variances = brute.pca_scores(matrix, matrix)
    expected = scores.rename(columns=lambda i: f"pc{i + 1}").reset_index()
    assert_same_rows(runs.rows(states.state_principal_components), expected)

    shares = (variances / variances.sum())[: min(matrix.shape)]
    expected = pd.DataFrame(
        {"component": range(1, len(shares) + 1), "variance_share": shares}
    )
    expected["cumulative_share"] = shares.cumsum()
    assert_same_rows(runs.rows(states.state_explained_variance), expected)


def test_wide_state_rates_have_one_column_per_state(spark, awkward_book, tmp_path):
    long_rates = to_pandas(states.state_default_rates(spark, awkward_book, tmp_path))
    wide_rates = pd.read_parquet(tmp_path / "wide_rates").set_index("obs_time")
    assert (
        len({name.lower() for name in wide_rates})
        == long_rates.state_orig_time.nunique()
    )
    ca_rates = (
        long_rates.query("state_orig_time == 'CA'").set_index("obs_time").default_rate
    )
    assert wide_rates.defaultrate_CA.to_dict() == ca_rates.to_dict()


def _compute_holdout_metrics(holdout: pd.DataFrame, predictions) -> dict:
    y = holdout.default_time
    return {
        "default_rate": y.mean(),
        "mean_pd": predictions.mean(),
        "auc": brute.auc(predictions, y),
        "log_loss": brute.log_loss(predictions, y),
    }
