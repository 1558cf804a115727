"""Test external score validation: jobs against brute-force references, operators on known cases."""

import math

import numpy as np
import pandas as pd
import pytest

from loanlens.plans import score_checks, score_checks_sql
from loanlens.runtime import create_local_df
from loanlens.validation import calibration, discrimination, report
from tests import brute_force as brute
from tests.books import read_pandas_table
from tests.support import assert_same_rows, to_pandas, run_sql


def read_scored_rows(book: str, table: str = "pd_scores") -> pd.DataFrame:
    return read_pandas_table(book, table).dropna(subset=["fit", "outcome"])


@pytest.mark.parametrize(
    "job, table",
    [
        (score_checks.validation_report, "pd_scores"),
        (score_checks.lgd_validation_report, "lgd_scores"),
    ],
)
def test_validation_reports(runs, book, job, table):
    output_dir = runs.folder(job)
    scores = read_scored_rows(book, table)
    expected = pd.DataFrame(
        {
            "model_name": name,
            **brute.compute_report_metrics(
                group.fit, group.outcome, table == "lgd_scores"
            ),
        }
        for name, group in scores.groupby("model_name")
    )
    assert_same_rows(runs.rows(job), expected.round(4))
    assert (
        pd.read_parquet(output_dir / "report/real_fit").n.sum()
        == scores.obs_time.count()
    )
    assert pd.read_parquet(output_dir / "report/fit_histogram").n.sum() == len(scores)
    is_non_constant = scores.groupby("model_name").fit.transform("nunique") > 1
    assert (
        pd.read_parquet(output_dir / "report/calibration").n.sum()
        == is_non_constant.sum()
    )


def test_report_accepts_custom_column_names(spark, small_book, tmp_path):
    column_mapping = {"fit": "score", "outcome": "defaulted", "obs_time": "quarter"}
    renamed = read_pandas_table(small_book, "pd_scores").rename(columns=column_mapping)
    renamed.to_parquet(tmp_path / "pd_scores.parquet")
    actual = score_checks.validation_report(
        spark, tmp_path, None, *column_mapping.values()
    )
    assert_same_rows(actual, score_checks.validation_report(spark, small_book))


def test_binomial_backtest(runs, book):
    output_dir = runs.folder(score_checks.binomial_backtest)
    expected = []
    for (name, period), group in read_scored_rows(book).groupby(
        ["model_name", "obs_time"]
    ):
        n = len(group)
        defaults = int(group.outcome.sum())
        p = group.fit.mean()
        metrics = [None] * 4
        if group.fit.between(0, 1).all():
            critical_count = n * p + float(brute.normal_quantile(0.99)) * math.sqrt(
                n * p * (1 - p)
            )
            posterior = brute.beta_cdf(p, defaults + 0.5, n - defaults + 0.5)
            p_values = brute.zero_small_p_values(
                [brute.binomial_at_least(defaults, n, p), posterior]
            )
            metrics = [critical_count, critical_count / n, *p_values]
        expected.append((name, period, n, defaults, p, *metrics))
    actual = runs.rows(score_checks.binomial_backtest)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    assert len(pd.read_parquet(output_dir / "densities").dropna()) == 50 * len(expected)


def test_hosmer_lemeshow(runs, book):
    bins = run_sql(book, score_checks_sql.CALIBRATION_BINS).query(
        "strategy == 'quantile'"
    )
    expected = []
    for name, group in bins.groupby("model_name"):
        p, statistic, p_value = group.mean_fit, None, None
        if p.between(0, 1, inclusive="neither").all():
            statistic = (group.n * (group.mean_outcome - p) ** 2 / (p * (1 - p))).sum()
        if statistic is not None and len(group) > 1:
            p_value = float(
                brute.zero_small_p_values(
                    brute.chi_square_tail(statistic, len(group) - 1)
                )
            )
        expected.append(
            (name, group.n.sum(), len(group), len(group) - 1, statistic, p_value)
        )
    actual = runs.rows(score_checks.hosmer_lemeshow)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_approximate_auc_is_within_error_bound(runs, book):
    expected = [
        (*key, len(group), group.outcome.sum(), brute.auc(group.fit, group.outcome))
        for key, group in read_scored_rows(book).groupby(["model_name", "obs_time"])
    ]
    actual = runs.rows(score_checks.approx_auc_by_period)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), rtol=0, atol=0.005
    )


@pytest.mark.parametrize("shape", ["smooth", "tied", "clustered"])
def test_auc_with_many_defaults(spark, shape):
    rng = np.random.default_rng(1)
    outcomes = (rng.random(60_000) < 0.4).astype(int)
    scores = rng.normal(outcomes)
    if shape == "tied":
        scores = np.where(rng.random(len(scores)) < 0.4, 0.5, scores.round(2))
    if shape == "clustered":
        scores = np.where(outcomes == 0, 0.7 + scores * 1e-9, scores)
    scores_df = spark.createDataFrame(
        pd.DataFrame({"fit": scores, "outcome": outcomes})
    )
    exact_auc = brute.auc(scores, outcomes)
    assert discrimination.auc(scores_df).first().auc == pytest.approx(
        exact_auc, abs=1e-12
    )
    assert discrimination.approximate_auc(scores_df).first().auc == pytest.approx(
        exact_auc, abs=0.005
    )


def test_metrics_match_hand_computed_values(spark):
    rows = [(0.8, 1), (0.6, 0), (0.6, 1), (0.2, 0)]
    scores_df = create_local_df(spark, rows, "fit double, outcome int")
    metrics = report.validation_metrics(scores_df).first()
    assert (metrics.n, metrics.defaults, metrics.auc) == (4, 2, 0.875)
    assert metrics.brier_score == pytest.approx(0.15)
    assert metrics.r2 == pytest.approx(0.4)
    assert metrics.binomial_p == pytest.approx(1 - 0.45**4 - 4 * 0.55 * 0.45**3)
    roc_df = (
        discrimination.roc_points(scores_df).orderBy("point_no").select("fpr", "tpr")
    )
    assert [tuple(point) for point in roc_df.collect()] == [
        (0, 0),
        (0, 0.5),
        (0.5, 1),
        (1, 1),
    ]
    counts = (
        discrimination.confusion_matrices(scores_df, [0.6])
        .select("tn", "fp", "fn", "tp")
        .first()
    )
    assert tuple(counts) == (1, 1, 0, 2)


def test_posterior_density_integrates_to_one(spark):
    counts_df = create_local_df(spark, [(40, 7)], "n bigint, defaults bigint")
    densities = to_pandas(calibration.jeffreys_densities(counts_df, points=2001))
    assert np.trapezoid(densities.posterior_density, densities.rate) == pytest.approx(1)
    assert densities.prior_density[[0, 1000, 2000]].tolist() == pytest.approx(
        [math.inf, 2 / math.pi, math.inf]
    )
