"""Test summary jobs against pandas reference implementations and expected invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from loanlens.plans import (
    estimation,
    features,
    profiles,
    score_checks,
    screening,
    states,
)
from loanlens.plans.conventions import CANDIDATE_BINS
from loanlens.streaming import monitors
from tests import brute_force as brute
from tests.books import read_pandas_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def panel(book) -> pd.DataFrame:
    return read_pandas_table(book)


@pytest.fixture(scope="module")
def scores(book) -> pd.DataFrame:
    return read_pandas_table(book, "pd_scores").dropna(subset=["fit", "outcome"])


def assert_table_matches(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert row equality after resetting the ``expected`` index, matching columns by position."""
    assert_same_rows(actual, expected.reset_index().set_axis(actual.columns, axis=1))


def assert_correlations(actual: pd.DataFrame, source_df: pd.DataFrame) -> None:
    matrix = actual.pivot(index="feature_a", columns="feature_b", values="correlation")
    assert_allclose(
        matrix,
        source_df[matrix.index].replace([np.inf, -np.inf], np.nan).corr(),
        atol=1e-9,
    )


def assign_quantile_bins(values: pd.Series, num_bins: int) -> pd.Series:
    edges = brute.quantile_edges(values, num_bins)
    bin_indices = np.searchsorted(edges[1:-1], values) if len(edges) > 1 else np.nan
    return pd.Series(bin_indices, values.index, name="bin")


def test_panel_profiles(runs, panel):
    info = runs.rows(profiles.panel_info).sort_values("ordinal")
    assert info.n_present.tolist() == panel.count().tolist()
    assert set(info.n_present + info.n_missing) == {len(panel)}
    summary_stats = panel.drop(columns=["id", "state_orig_time"]).describe().T
    assert_table_matches(runs.rows(profiles.describe_features), summary_stats)

    valid_df = panel[["orig_time", "default_time"]].dropna().astype(int).astype(str)
    counts = pd.crosstab(
        valid_df.orig_time, valid_df.default_time, margins=True
    ).stack()
    assert_table_matches(runs.rows(profiles.origination_crosstab), counts[counts > 0])
    low, high = panel.ltv_time.quantile([0.01, 0.99])
    actual = runs.rows(features.treat_ltv_outliers)
    assert_allclose(actual.ltv_winsorized, actual.ltv_time.clip(low, high))
    assert actual.is_outlier.equals((actual.ltv_time - actual.ltv_winsorized).abs() > 0)


def test_liquidity_trends_quartiles_and_correlations(runs, panel):
    required_cols = [
        "obs_time",
        "default_time",
        "fico_orig_time",
        "equity_time",
        "cep_time",
    ]
    by_period = brute.with_liquidity(panel)[required_cols].dropna().groupby("obs_time")
    trend = pd.concat([by_period.size(), by_period.mean()], axis=1)
    assert_table_matches(runs.rows(profiles.period_risk_trend), trend)

    floored_df = brute.with_liquidity(panel, 100_000)
    cep, equity = (
        floored_df.groupby("obs_time")[name] for name in ("cep_time", "equity_time")
    )
    stats = [
        *map(cep.quantile, (0.25, 0.5, 0.75)),
        equity.quantile(0.25),
        equity.mean(),
    ]
    stats = pd.concat([*stats, equity.quantile(0.75)], axis=1, ignore_index=True)
    assert_table_matches(runs.rows(profiles.liquidity_equity_quartiles), stats)
    assert_correlations(runs.rows(profiles.correlation_matrix), floored_df)


def test_default_rates_by_dimension_and_band(runs, panel):
    valid_df = panel.dropna(subset="default_time")
    dimensions = {
        "time": valid_df.obs_time,
        "vintage": valid_df.orig_time.clip(0, 30),
        "age": (valid_df.obs_time - valid_df.orig_time).clip(upper=40),
    }
    aggs = ["size", "sum", "mean"]
    rates = {
        name: valid_df.default_time.groupby(key).agg(aggs)
        for name, key in dimensions.items()
    }
    assert_table_matches(
        runs.rows(profiles.default_rate_by_time_vintage_age), pd.concat(rates)
    )

    bands = {}
    for name, edges in (
        ("ltv_time", range(10, 141, 10)),
        ("fico_orig_time", range(400, 801, 50)),
    ):
        by_band = panel.groupby(np.digitize(panel[name].fillna(0), edges))
        columns = [
            by_band.size(),
            by_band.size() - by_band[name].count(),
            by_band[[name, "default_time"]].mean(),
        ]
        bands[name] = pd.concat(columns, axis=1, ignore_index=True)
    assert_table_matches(runs.rows(profiles.band_profiles), pd.concat(bands))


def test_default_rates_by_state(runs, panel):
    group_cols = ["obs_time", "state_orig_time"]
    valid_df = panel.dropna(subset=[*group_cols, "default_time"])
    actual = runs.rows(states.state_default_rates).drop(columns="n")
    assert_table_matches(actual, brute.rate_matrix(valid_df).stack())
    grouped = valid_df.drop_duplicates(["id", "obs_time"]).groupby(group_cols)
    expected = grouped.default_time.agg(["size", "sum", "mean"]).join(
        grouped.balance_time.sum()
    )
    assert_table_matches(runs.rows(monitors.stream_default_rates), expected)


def test_weights_of_evidence(runs, panel):
    tables = {}
    encoded_df = panel.dropna(subset=["default_time", *CANDIDATE_BINS]).copy()
    for name, num_bins in CANDIDATE_BINS.items():
        valid_df = panel.dropna(subset=[name, "default_time"])
        bin_labels = (
            assign_quantile_bins(valid_df[name], num_bins)
            if num_bins
            else valid_df[name]
        )
        counts = pd.crosstab(bin_labels, valid_df.default_time)[[1, 0]]
        p_bad, p_good = (counts[outcome] / counts[outcome].sum() for outcome in (1, 0))
        with np.errstate(divide="ignore"):
            tables[name] = counts.assign(
                woe=np.log(p_bad / p_good), iv=(p_bad - p_good) * np.log(p_bad / p_good)
            )
        encoded_df[name] = bin_labels.map(tables[name].woe)
    assert_table_matches(runs.rows(screening.woe_table), pd.concat(tables))
    columns = ["obs_time", "default_time", *CANDIDATE_BINS]
    assert_table_matches(
        runs.rows(screening.woe_encode), encoded_df.set_index("id")[columns]
    )
    assert_correlations(runs.rows(screening.woe_correlation), encoded_df)
    ranking = runs.rows(screening.information_value_ranking).sort_values("iv_rank")
    assert_allclose(ranking.iv, [tables[name].iv.sum() for name in ranking.feature])
    labels = np.array(["too_low", "weak", "moderate", "strong"])
    assert (
        ranking.strength.tolist()
        == labels[np.digitize(ranking.iv, [0.02, 0.1, 0.3])].tolist()
    )
    assert ranking.iv.is_monotonic_decreasing


def test_gradient_descent_steps_and_loss_profiles(runs, panel):
    lgd_df = panel.query("default_time == 1").dropna(
        subset=["res_time", "lgd_time", "ltv_time"]
    )
    x, y = lgd_df.ltv_time / 100, lgd_df.lgd_time
    fico, labels = panel[["fico_orig_time", "default_time"]].dropna().to_numpy().T
    cost_fns = {
        "mse": lambda b: ((y - b * x) ** 2).mean(),
        "cross_entropy": lambda b: brute.log_loss(brute.sigmoid(b * fico), labels),
    }
    update_fns = {
        "mse": lambda b: 0.01 * (2 * x * (y - b * x)).mean(),
        "cross_entropy": lambda b: 1e-5
        * (fico * (labels - brute.sigmoid(b * fico))).mean(),
    }
    for row in runs.rows(estimation.loss_profiles).itertuples():
        assert row.cost == pytest.approx(cost_fns[row.loss](row.beta))
    for loss, job in zip(
        cost_fns, (estimation.descend_linear, estimation.descend_logistic)
    ):
        history = runs.rows(job).set_index("step")
        for step in (0, 1, 50, 998):
            beta = history.beta[step]
            assert history.cost[step] == pytest.approx(cost_fns[loss](beta))
            assert history.beta[step + 1] == pytest.approx(
                beta + update_fns[loss](beta)
            )


def test_classification_metrics_and_roc_curves(runs, scores):
    matrices = runs.rows(score_checks.confusion_by_threshold).groupby("model_name")
    reports = runs.rows(score_checks.classification_report).set_index(
        ["model_name", "label"]
    )
    curves = (
        runs.rows(score_checks.roc_curve).sort_values("point_no").groupby("model_name")
    )
    for model, group in scores.groupby("model_name"):
        for row in matrices.get_group(model).itertuples():
            cell_ids = 2 * group.outcome.astype(int) + (group.fit >= row.threshold)
            assert [row.tn, row.fp, row.fn, row.tp] == np.bincount(
                cell_ids, minlength=4
            ).tolist()
        y_pred = group.fit >= 0.05
        weighted = reports.loc[model, "weighted"]
        accuracy = (y_pred == group.outcome).mean()
        precision = group.outcome[y_pred].mean()
        assert (weighted.recall_score, weighted.accuracy) == pytest.approx(
            (accuracy, accuracy)
        )
        assert reports.precision_score[model, "1"] == pytest.approx(
            np.nan_to_num(precision)
        )
        curve = curves.get_group(model)
        assert curve.threshold.iloc[1:].tolist() == sorted(set(group.fit), reverse=True)
        assert_allclose(
            np.trapezoid(curve.tpr, curve.fpr), brute.auc(group.fit, group.outcome)
        )

    keys = ["model_name", "portfolio"]
    aucs = scores.groupby(keys)[["fit", "outcome"]].apply(
        lambda df: brute.auc(df.fit, df.outcome)
    )
    assert_table_matches(runs.rows(score_checks.portfolio_auc)[[*keys, "auc"]], aucs)


def test_calibration_tables(runs, scores, book):
    def summarize(df: pd.DataFrame, keys) -> pd.DataFrame:
        return df.groupby(keys).agg(
            n=("fit", "size"), p=("fit", "mean"), y=("outcome", "mean")
        )

    curves = {}
    for model, group in scores.groupby("model_name"):
        curves[model, "quantile"] = summarize(
            group, assign_quantile_bins(group.fit, 10)
        )
        curves[model, "uniform"] = summarize(
            group, np.digitize(group.fit, np.arange(1, 20) / 20)
        )
    curves = {key: curve for key, curve in curves.items() if len(curve)}
    assert_table_matches(runs.rows(score_checks.calibration_curve), pd.concat(curves))

    tables = {"pd": scores, "lgd": read_pandas_table(book, "lgd_scores").dropna()}
    by_period = {
        risk: summarize(df, ["model_name", "obs_time"]) for risk, df in tables.items()
    }
    assert_table_matches(
        runs.rows(score_checks.real_fit_by_period), pd.concat(by_period)
    )


def test_score_histograms_and_entropy_metrics(runs, scores, book):
    model_scores = (
        read_pandas_table(book, "pd_scores")
        .dropna(subset="fit")
        .groupby("model_name")
        .fit
    )
    histograms = runs.rows(score_checks.fit_histogram).sort_values("bin")
    for model, bins in histograms.groupby("model_name"):
        values = np.sort(model_scores.get_group(model))
        lower, upper = (
            np.searchsorted(values, bins.bin_high + eps) for eps in (-1e-12, 1e-12)
        )
        assert len(bins) == 20 and bins.n.cumsum().between(lower, upper).all()
        assert bins.density @ (bins.bin_high - bins.bin_low) == pytest.approx(1)

    for row in runs.rows(score_checks.information_measures).itertuples():
        df = scores[(scores.model_name == row.model_name) & scores.fit.between(0, 1)]
        expected = [
            brute.log_loss(p, df.outcome) for p in (df.fit, df.fit, df.outcome.mean())
        ]
        actual = [
            row.cross_entropy,
            row.information_bits * math.log(2),
            row.base_entropy,
        ]
        assert actual == pytest.approx(expected)
