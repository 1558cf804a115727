"""Test sampling, screening and feature jobs that cannot be expressed in SQL."""

import numpy as np
import pandas as pd
import pytest

from loanlens.plans import extracts, features, profiles, screening
from loanlens.plans.conventions import CANDIDATES
from tests import brute_force as brute
from tests.books import add_file, read_pandas_table
from tests.support import assert_same_rows, to_pandas


def assert_rank_is_close(values: pd.Series, estimate: float, quantile: float) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_sample_is_uniform_exact_size_and_layout_independent(
    spark, runs, book, tmp_path
):
    sample = runs.rows(extracts.sample_rows)
    panel = read_pandas_table(book)
    assert len(sample) == 1000
    normalized_sample, normalized_panel = (
        df[sample.columns]
        .astype({"obs_time": float, "default_time": float})
        .astype(str)
        for df in (sample, panel)
    )
    assert (
        normalized_panel.value_counts().sub(
            normalized_sample.value_counts(), fill_value=0
        )
        >= 0
    ).all()
    for condition in (
        "obs_time <= 20",
        "state_orig_time == 'CA'",
        "ltv_time > 80",
        "id % 2 == 0",
    ):
        assert abs(sample.eval(condition).mean() - panel.eval(condition).mean()) <= 0.07
    reordered_book = add_file(tmp_path, "loan_panel", panel.sort_values("ltv_time"))
    assert_same_rows(
        extracts.sample_rows(spark, reordered_book), sample, rtol=0, atol=0
    )


def test_sample_larger_than_panel_returns_all_rows(spark, small_book):
    assert extracts.sample_rows(spark, small_book, 10**6).count() == len(
        read_pandas_table(small_book)
    )


def test_watchlist_split_is_complete_and_disjoint(runs, book):
    output_dir = runs.folder(extracts.watchlist_histories)
    listed = runs.rows(extracts.watchlist_histories)
    unlisted = pd.read_parquet(output_dir / "unlisted_panel")
    assert len(listed) + len(unlisted) == len(read_pandas_table(book))
    assert not set(listed.id) & set(unlisted.id)


def test_trimming_removes_only_outliers(spark, small_book, tmp_path):
    treated = to_pandas(features.treat_ltv_outliers(spark, small_book, tmp_path))
    inliers = treated[~treated.is_outlier][["id", "obs_time", "ltv_time"]]
    assert_same_rows(
        pd.read_parquet(tmp_path / "trimmed_panel")[inliers.columns], inliers
    )


def test_missing_value_study(spark, runs, book):
    output_dir = runs.folder(features.missing_value_study)
    summary = runs.rows(features.missing_value_study)
    scores = pd.read_parquet(output_dir / "scores")
    true_fico = scores.fico_true
    is_masked = scores.blanked
    assert len(scores) == len(
        read_pandas_table(book).dropna(subset=["fico_orig_time", "ltv_time"])
    )
    assert (
        is_masked.sum() == 4 * (true_fico <= 650).sum() // 5
        and true_fico[is_masked].max() <= 650
    )
    assert true_fico[is_masked].mean() == pytest.approx(
        true_fico[true_fico <= 650].mean(), rel=0.002
    )

    observed = true_fico.mask(is_masked)
    regression = np.polynomial.Polynomial.fit(
        scores.ltv_time[~is_masked], observed.dropna(), 1
    )
    fill_values = {
        "constant": 627.524,
        "median": observed.median(),
        "regression": regression(scores.ltv_time),
    }
    expected = [
        ("original", len(true_fico), 0, true_fico.mean(), true_fico.std(), None),
        ("deleted", observed.count(), 0, observed.mean(), observed.std(), None),
    ]
    for strategy, fill_value in fill_values.items():
        imputed = observed.where(~is_masked, fill_value)
        rmse = np.sqrt(((imputed - true_fico)[is_masked] ** 2).mean())
        expected.append(
            (
                strategy,
                len(true_fico),
                is_masked.sum(),
                imputed.mean(),
                imputed.std(),
                rmse,
            )
        )
    assert_same_rows(summary, pd.DataFrame(expected, columns=summary.columns))
    assert_same_rows(features.missing_value_study(spark, book), summary)


def test_probability_scales(runs, book):
    panel = read_pandas_table(book)
    z = brute.standardize(panel[["fico_orig_time"]]).fico_orig_time
    ratio = panel.ltv_time / 100
    ratio = ratio.where((ratio > 0) & (ratio < 1))
    expected = panel[["id", "obs_time"]].assign(
        fico_logistic=brute.sigmoid(z),
        fico_normal=brute.normal_cdf(z),
        ltv_logit=np.log(ratio / (1 - ratio)),
        ltv_probit=brute.normal_quantile(ratio.fillna(0)),
    )
    assert_same_rows(
        runs.rows(features.probability_scales), expected, rtol=0, atol=1e-11
    )


def test_t_test_and_feature_selection(runs, book):
    output_dir = runs.folder(screening.select_best_features)
    panel = read_pandas_table(book).dropna(subset=["default_time", *CANDIDATES])
    dof, expected = len(panel) - 2, []
    for name in CANDIDATES:
        r = abs(panel[name].corr(panel.default_time))
        t = r * np.sqrt(dof / (1 - r * r))
        p_value = float(brute.zero_small_p_values(brute.t_two_sided(t, dof)))
        expected.append(
            (name, len(panel), *panel.groupby("default_time")[name].mean(), t, p_value)
        )
    actual = runs.rows(screening.means_test)
    expected = pd.DataFrame(expected, columns=actual.columns[:-1])
    expected["t_rank"] = expected.t_stat.rank(ascending=False)
    assert_same_rows(actual, expected)

    actual = runs.rows(screening.select_best_features)
    expected = expected.assign(f_stat=expected.t_stat**2, selected=expected.t_rank <= 5)
    assert_same_rows(actual, expected[actual.columns])
    reduced = panel[
        ["id", "obs_time", "default_time", *expected.feature[expected.selected]]
    ]
    assert_same_rows(pd.read_parquet(output_dir / "reduced_panel"), reduced)


def test_approximate_quantiles_are_within_error_bound(runs, book):
    panel_by_period = dict(iter(read_pandas_table(book).groupby("obs_time")))
    estimates = runs.rows(profiles.approx_feature_quantiles)
    assert len(estimates) == 25 * len(panel_by_period)
    for row in estimates.itertuples():
        values = panel_by_period[row.obs_time][row.feature].dropna()
        assert row.n == len(values)
        assert_rank_is_close(values, row.estimate, row.pct / 100)


def test_approximate_bins_have_exact_counts(runs, book):
    panel = read_pandas_table(book)
    woe_bins = runs.rows(screening.approx_woe_bins)
    assert len(woe_bins) == 40
    for name, bins in woe_bins.sort_values("bin").groupby("feature"):
        rows = panel.dropna(subset=["default_time", name])
        assert bins.upper_edge.iloc[-1] == rows[name].max()
        for row in bins.itertuples():
            assert_rank_is_close(rows[name], row.upper_edge, (row.bin + 1) / 10)
        counts = pd.crosstab(
            np.searchsorted(bins.upper_edge, rows[name]), rows.default_time
        )
        counts = counts.reindex(range(10), fill_value=0)
        shares = (counts / counts.sum()).replace(0, np.nan)
        expected = bins.assign(
            n=len(rows),
            defaults=counts[1].values,
            non_defaults=counts[0].values,
            woe=np.log(shares[1] / shares[0]).values,
        )
        assert_same_rows(bins, expected)
