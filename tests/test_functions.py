"""Test edge cases of the column functions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.functions import basis, distributions, loans, scalars
from loanlens.functions.sqltext import number
from loanlens.runtime import create_local_df
from tests import brute_force as brute


def evaluate_expression(spark, expression, values) -> list:
    df = create_local_df(spark, zip(values), "x double")
    return [row[0] for row in df.select(expression).collect()]


def test_clamping_preserves_nulls(spark):
    assert evaluate_expression(spark, scalars.clamp("x", 0, 30), [-1, 5, 31, None]) == [
        0,
        5,
        30,
        None,
    ]
    losses = evaluate_expression(
        spark, scalars.bound_loss("x"), [-1, 0, 0.00005, 1, None]
    )
    assert losses == [0.0001, 0.0001, 0.00005, 0.9999, None]


def test_link_functions_and_entropy(spark):
    assert evaluate_expression(spark, scalars.log_odds("x"), [-1, 0, 0.5, 1, 2]) == [
        None,
        None,
        0,
        None,
        None,
    ]
    assert evaluate_expression(spark, scalars.logistic("x"), [-1e4, 0, 1e4]) == [
        0,
        0.5,
        1,
    ]
    assert evaluate_expression(spark, scalars.entropy("x"), [0, 0.5, 1, None]) == [
        0,
        math.log(2),
        0,
        None,
    ]


def test_annuity_payments_fully_amortize_loan(spark):
    payment = loans.annuity(F.lit(1000.0), "x", F.lit(2))
    assert evaluate_expression(spark, payment, [0.5, 0, None]) == [
        pytest.approx(900),
        None,
        None,
    ]
    balance = loans.scheduled_balance(F.lit(1000.0), F.lit(0.5), F.lit(900.0), "x")
    assert evaluate_expression(spark, balance, [0, 1, 2]) == [1000, 600, 0]


def test_binning_and_dummy_encoding_at_boundaries(spark):
    values = [None, 9, 10, 15, 20, 21]
    assert evaluate_expression(spark, basis.left_closed_bin("x", [10, 20]), values) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    assert evaluate_expression(
        spark, basis.right_closed_bin("x", [10, 20]), values
    ) == [None, 0, 0, 1, 1, 2]
    dummies = evaluate_expression(spark, basis.dummies("x", 3), [None, 0, 2, 3])
    assert dummies == [[0, 0], [0, 0], [0, 1], [0, 0]]


def test_sql_literals_round_trip_exactly(spark):
    values = [0.1, -1e-300, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, None]
    assert list(spark.range(1).selectExpr(*map(number, values)).first()) == values


def test_normal_distribution(spark):
    x = [-1e300, *np.linspace(-12, 12, 961), 1e300]
    cdf = evaluate_expression(spark, distributions.normal_cdf("x"), x)
    np.testing.assert_allclose(cdf, brute.normal_cdf(x), rtol=0, atol=1e-15)
    assert pd.Series(cdf).is_monotonic_increasing

    p = [
        *np.logspace(-300, -1, 300),
        *np.linspace(0.1, 0.9, 81),
        *(1 - np.logspace(-1, -15, 29)),
    ]
    quantiles = evaluate_expression(
        spark, distributions.normal_quantile("x"), [*p, 0, 1, -3, None]
    )
    np.testing.assert_allclose(quantiles[:-4], brute.normal_quantile(p), rtol=1e-14)
    assert quantiles[-4:] == [None] * 4


@pytest.mark.parametrize("dof", [1, 4, 250, 999_999, 1_000_001])
def test_t_two_sided_p_value(spark, dof):
    t_stats = [0.0, 0.7, -2.5, 5.0]
    df = create_local_df(spark, [(t, dof) for t in t_stats], "t double, dof long")
    p_values = [
        row[0]
        for row in df.select(distributions.t_two_sided_p_value("t", "dof")).collect()
    ]
    assert p_values == pytest.approx(
        [brute.t_two_sided(t, dof) for t in t_stats], rel=1e-7
    )


def test_binomial_upper_tail_with_trillion_trials(spark):
    tail = distributions.binomial_upper_tail(
        F.lit(2 * 10**10 + 140_000), F.lit(10**12), "x"
    )
    assert evaluate_expression(spark, tail, [0.02, None]) == [
        pytest.approx(0.158655, abs=1e-5),
        None,
    ]
