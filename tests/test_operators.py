"""Tests for DataFrame operators and estimators on small edge-case inputs."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.models.glm import GlmSpec, fit_glms, fit_logit
from loanlens.models.linear import LeastSquares, t_critical
from loanlens.operators import blocks, ordering, quantiles, sampling
from loanlens.operators.resolution import impute_unresolved_losses
from loanlens.operators.scaling import Scaler
from loanlens.operators.woe import WoeEncoder
from loanlens.runtime import create_local_df
from tests import brute_force as brute
from tests.support import to_pandas

QUANTILE_PROBABILITIES = [0, 0.01, 0.25, Fraction(1, 3), 0.5, 0.99, 1]


@pytest.fixture(scope="module")
def loans(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 3000))
    y = (rng.random(3000) < brute.sigmoid(a - 0.8 * b - 1)).astype(int)
    pdf = pd.DataFrame(
        {"a": a, "b": b, "sum": a + b, "far": 1e6 + a, "same": 0.1, "y": y}
    )
    return pdf, spark.createDataFrame(pdf)


def collect_with_partition_id(df) -> pd.DataFrame:
    return to_pandas(df.withColumn("task", F.spark_partition_id()))


@pytest.mark.parametrize("subdivisions", [4096, 8])
def test_exact_quantiles_of_pathological_distributions(
    spark, monkeypatch, subdivisions
):
    monkeypatch.setattr(quantiles, "SUBDIVISIONS", subdivisions)
    rng = np.random.default_rng(0)
    noise = rng.normal(size=30_000)
    pdf = pd.DataFrame(
        {
            "narrow": 1e6 + 1e-7 * noise,
            "vast": np.sign(noise) * 10.0 ** rng.uniform(-300, 300, len(noise)),
            "tied": np.where(np.abs(noise) < 0.6, 0.0, noise),
            "sparse": np.where(noise > 3.5, noise, np.nan),
            "whole": (noise * 3).astype(int),
        }
    )
    groups = np.minimum(np.arange(len(pdf)) ** 0.25, 2).astype(int)
    df = spark.createDataFrame(pdf.assign(g=groups))
    actual = quantiles.exact_quantiles(
        df, dict.fromkeys(pdf, QUANTILE_PROBABILITIES), ["g"]
    ).collect()
    assert len(actual) == (pdf.groupby(groups).count() > 0).sum().sum()
    for row in actual:
        values = pdf[row.feature][groups == row.g].dropna()
        assert row.n == len(values)
        np.testing.assert_allclose(
            row.quantiles,
            values.quantile(np.array(QUANTILE_PROBABILITIES, float)),
            1e-10,
        )
        if row.feature == "narrow":
            assert row.quantiles[4] == values.median()


def test_approximate_quantiles_of_clustered_values(spark):
    values = np.sort(5 + np.random.default_rng(0).standard_cauchy(50_000) * 1e-8)
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    estimates = (
        quantiles.approximate_quantiles(df, {"x": QUANTILE_PROBABILITIES})
        .first()
        .quantiles
    )
    ranks = np.searchsorted(values, estimates)
    assert values[ranks].tolist() == estimates and (ranks[0], ranks[-1]) == (0, 49_999)
    np.testing.assert_allclose(
        ranks + 1, 50_000 * np.array(QUANTILE_PROBABILITIES, float), atol=51
    )


def test_row_numbering_splits_hot_key_across_partitions(spark):
    df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    numbered = collect_with_partition_id(ordering.with_row_number(df, ["key"], "place"))
    assert numbered.task.value_counts().max() < 20_000
    assert numbered.place.tolist() == list(range(90_000))
    assert numbered.key.is_monotonic_increasing


def test_explode_range_splits_large_ranges_across_partitions(spark):
    counts_df = create_local_df(spark, [(0,), (1,), (200_000,)], "n long")
    exploded = collect_with_partition_id(ordering.explode_range(counts_df, "n", "i"))
    assert sorted(exploded.i) == [0, *range(200_000)]
    assert exploded.task.value_counts().max() < 100_000


def test_duplicate_rows_are_sampled_uniformly(spark):
    df = spark.range(3000).selectExpr("IF(id < 1500, -1, id) AS key")
    sample = to_pandas(sampling.sample_exact_size(df, 2000, seed=1)).key
    assert len(sample) == 2000 and sample[sample > 0].is_unique
    assert (sample == -1).mean() == pytest.approx(0.5, abs=0.03)


def test_scaler_handles_constant_and_all_null_columns(spark):
    df = create_local_df(
        spark, [(0.1, None, v) for v in (1, 3, None)], "c double, e double, v int"
    )
    scaled = (
        Scaler.fit(df, df.columns).transform(df).select("z_c", "z_e", "z_v").collect()
    )
    assert [tuple(row) for row in scaled] == [
        (0, None, -1),
        (0, None, 1),
        (0, None, None),
    ]


def test_woe_encoder_matches_hand_computed_values(spark, tmp_path):
    counts = {
        ("A", 1): 1,
        ("A", 0): 3,
        ("b", 1): 3,
        ("b", 0): 1,
        ("", 0): 4,
        (None, 1): 9,
    }
    records = [(*cell, 2.5) for cell, count in counts.items() for _ in range(count)]
    train_df = create_local_df(spark, records, "state string, y int, flat double")
    WoeEncoder.fit(train_df, "y", {"state": None, "flat": 4}).save(
        spark, f"{tmp_path}/woe.json"
    )
    encoder = WoeEncoder.load(spark, f"{tmp_path}/woe.json")

    records = [(state, 1.0) for state in ("", "A", "b", "Z", None)]
    test_df = create_local_df(spark, records, "state string, flat double")
    weights = [row.state_woe for row in encoder.transform(test_df).collect()]
    assert weights == pytest.approx(
        [-math.inf, math.log(2 / 3), math.log(6), None, None]
    )
    scorecard = encoder.neutralized().transform(test_df, unseen=0.0).collect()
    assert [row.state_woe for row in scorecard] == [0, *weights[1:3], 0, None]
    (iv_row,) = encoder.information_values(spark).collect()
    assert tuple(iv_row) == ("state", 12, 3, math.inf, "strong", 1)


def test_unresolved_losses_are_imputed_from_longer_workouts(spark):
    resolved = [(10, 9, 0.9), (10, 12, 0.2), (10, 17, 0.6), (10, 40, None)]
    unresolved = [(60, None, 5.0), (58, None, None), (50, None, 0.3), (None, None, 0.3)]
    schema = "obs_time long, res_time long, lgd_time double"
    df = create_local_df(spark, resolved + unresolved, schema)
    imputed_df = (
        impute_unresolved_losses(df).where("imputed").select("obs_time", "lgd_time")
    )
    assert dict(imputed_df.collect()) == {60: 0.4, 58: 0.6, 50: None}


def test_collinear_terms_have_no_estimates(loans):
    pdf, df = loans
    coef, std_errors, log_likelihood = brute.fit_glm_irls(pdf[["a", "b"]], pdf.y)
    specs = [GlmSpec(["a", "same", "b", "sum"]), GlmSpec(["far", "b"])]
    model, shifted_model = fit_glms(df, "y", specs)
    assert model.converged and model.log_likelihood == pytest.approx(log_likelihood)
    assert model.coefficients == pytest.approx([*coef[:2], None, coef[2], None])
    assert model.std_errors == pytest.approx(
        [*std_errors[:2], None, std_errors[2], None]
    )
    assert shifted_model.coefficients[1:] == pytest.approx(coef[1:])


def test_fits_without_an_intercept(loans):
    pdf, df = loans
    (model,) = fit_glms(df, "y", [GlmSpec(["a"], intercept=False)])
    intercept, slope = model.coefficients
    assert intercept == 0
    assert pdf.a @ (brute.sigmoid(slope * pdf.a) - pdf.y) == pytest.approx(0, abs=1e-9)
    ols_model = LeastSquares(df, "y", ["a"]).ordinary(intercept=False)
    assert ols_model.coefficients == pytest.approx([0, pdf.a @ pdf.y / (pdf.a @ pdf.a)])


def test_fits_without_a_finite_optimum_report_non_convergence(loans):
    separable_filter = "y = 1 AND a > 0 OR y = 0 AND a < 0"
    specs = [
        GlmSpec(["a"], predicate) for predicate in ("y = 0", separable_filter, "false")
    ]
    single_class_model, separable_model, empty_model = fit_glms(
        loans[1], "y", specs, tabulate=True
    )
    assert not (
        single_class_model.converged
        or separable_model.converged
        or empty_model.converged
    )
    assert separable_model.log_likelihood == pytest.approx(0, abs=1e-6)
    assert empty_model.coefficients == [None, None]


def test_fit_is_consistent_with_many_partitions_and_large_frequency_tables(
    loans, monkeypatch
):
    expected = fit_logit(loans[1], "y", ["a", "b"], tabulate=True).coefficients
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "MAX_RESIDENT_CELLS", 10)
    for tabulate in (False, True):
        model = fit_logit(loans[1].repartition(7), "y", ["a", "b"], tabulate)
        assert model.coefficients == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("dof", [1, 2, 7, 45, 3000])
def test_t_critical_values(dof):
    assert brute.t_two_sided(t_critical(0.95, dof), dof) == pytest.approx(
        0.05, rel=1e-9
    )
