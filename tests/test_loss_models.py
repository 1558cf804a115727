"""Test the linear LGD and LTV models against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from loanlens.models.design import Design, factor_block
from loanlens.plans import estimation, loss_models
from tests import brute_force as brute
from tests.books import add_file, read_pandas_table
from tests.support import assert_same_rows, to_pandas


def get_resolved_defaults(book: str, *features: str) -> pd.DataFrame:
    defaults = read_pandas_table(book).query("default_time == 1")
    return defaults.dropna(subset=["res_time", "lgd_time", *features])


def test_saved_preprocessing_reproduces_output(spark, small_book, tmp_path):
    expected = loss_models.prepare_lgd_data(
        spark, small_book, tmp_path, "orig_time", 20
    )
    saved_path = f"{tmp_path}/preparation.json"
    actual = loss_models.prepare_lgd_data(
        spark, small_book, preparation_path=saved_path
    )
    assert_same_rows(actual, expected, rtol=0, atol=0)


def test_lasso_and_ridge_satisfy_optimality_conditions(runs, book):
    features = list(loss_models.LOSS_FEATURES)
    defaults = get_resolved_defaults(book, *features)
    x = brute.add_intercept(brute.standardize(defaults[features]))
    y = defaults.lgd_time.to_numpy()
    fits = runs.rows(loss_models.penalized_lgd)
    assert len(fits) == 56
    for (penalty, weight), fit in fits.groupby(["penalty", "penalty_weight"]):
        coef = fit.set_index("term").coef[["intercept", *features]].to_numpy()
        residuals = x @ coef - y
        penalty_term = brute.assert_penalized_optimum(
            2 * x.T @ residuals, coef, weight, penalty == "lasso"
        )
        assert fit.objective.iloc[0] == pytest.approx(
            residuals @ residuals + penalty_term
        )


def test_degree_sweep(runs, book):
    defaults = get_resolved_defaults(book, "ltv_time").query("obs_time <= 40").copy()
    is_train = defaults.obs_time <= 26
    x = defaults.ltv_time.clip(*defaults.ltv_time[is_train].quantile([0.01, 0.99]))
    errors = {
        f"mse_{degree}": np.polynomial.Legendre.fit(
            x[is_train], defaults.lgd_time[is_train], degree
        )(x)
        for degree in (1, 3, 20)
    }
    errors = (
        pd.DataFrame(errors).set_index(defaults.index).sub(defaults.lgd_time, axis=0)
        ** 2
    )
    splits = errors.groupby(
        is_train.map({True: "train", False: "test"}).rename("split")
    )
    expected = splits.size().rename("n").to_frame().join(splits.mean()).reset_index()
    assert_same_rows(runs.rows(loss_models.degree_sweep), expected, rtol=1e-5)


def test_degree_sweep_returns_null_with_too_few_distinct_values(spark, tmp_path):
    panel = pd.DataFrame({"id": range(9), "ltv_time": [50, 70, 90] * 3}).eval(
        "lgd_time = id / 9"
    )
    book = add_file(
        tmp_path, "loan_panel", panel.assign(obs_time=5, res_time=6, default_time=1)
    )
    (row,) = loss_models.degree_sweep(spark, book).collect()
    assert (row.split, row.mse_3, row.mse_20) == ("train", None, None)
    assert row.mse_1 == pytest.approx(2 / 27)


def test_higher_degree_does_not_increase_training_error_with_outlier():
    rng = np.random.default_rng(0)
    for size in rng.integers(22, 100, 600):
        x = np.append(rng.normal(-0.8, 0.06, size).clip(-1), 1)
        terms = np.polynomial.chebyshev.chebvander(x, 20)
        y = rng.normal(size=len(x))
        design = Design.of(
            factor_block(np.vstack([terms.T[1:], y]), np.ones(len(x))), 20
        )
        errors = []
        for degree in (3, 20):
            independent_cols = design.independent(range(degree + 1))
            r = design.factor([*independent_cols, -1])
            predictions = terms[:, independent_cols] @ np.linalg.solve(
                r[:-1, :-1], r[:-1, -1]
            )
            errors.append(np.sum((predictions - y) ** 2))
        assert errors[1] <= errors[0]


def test_regression_summary(runs, book):
    panel = read_pandas_table(book).dropna(
        subset=["ltv_time", "ltv_orig_time", "gdp_time"]
    )
    x = brute.add_intercept(panel[["ltv_orig_time", "gdp_time"]])
    dof = len(panel) - 3
    coef, (rss,), *_ = np.linalg.lstsq(x, panel.ltv_time)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / dof)
    actual = runs.rows(estimation.ols_current_ltv)
    critical_value = ((actual.ci_high - actual.coef) / actual.std_err)[0]
    assert brute.t_two_sided(critical_value, dof) == pytest.approx(0.05, rel=1e-8)
    expected = {
        "term": ["intercept", "ltv_orig_time", "gdp_time"],
        "n": len(panel),
        "coef": coef,
        "std_err": std_errors,
        "t_stat": coef / std_errors,
        "p_value": brute.zero_small_p_values(
            [brute.t_two_sided(t, dof) for t in coef / std_errors]
        ),
        "ci_low": coef - critical_value * std_errors,
        "ci_high": coef + critical_value * std_errors,
        "r2": 1 - rss / len(panel) / panel.ltv_time.var(ddof=0),
    }
    assert_same_rows(actual, pd.DataFrame(expected))


def test_collinear_regression_has_no_estimates(spark, tmp_path):
    panel = pd.DataFrame(
        {"id": range(6), "ltv_time": range(6), "ltv_orig_time": [1, 3, 2, 5, 4, 9]}
    )
    book = add_file(tmp_path, "loan_panel", panel.assign(gdp_time=0.1))
    summary = to_pandas(estimation.ols_current_ltv(spark, book))
    assert summary.n.tolist() == [6] * 3
    assert summary.drop(columns=["term", "n"]).isna().all(axis=None)
