"""Test provisions, capital and the loan history audit against pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from loanlens.models.multinomial import MultinomialModel
from loanlens.plans import extracts, ingestion, loss_models, provisions
from tests import brute_force as brute
from tests.books import read_pandas_table
from tests.support import assert_same_rows


def test_lifetime_expected_loss(spark, runs, book):
    output_dir = runs.folder(provisions.lifetime_expected_loss)
    features = [*provisions.EXIT_FEATURES]
    model = MultinomialModel.load(spark, f"{output_dir}/model.json")
    panel = read_pandas_table(book).dropna(subset=[*features, "status_time"])
    x = brute.add_intercept(panel[features])
    odds = np.exp(x @ np.transpose(model.coefficients))
    probs = odds / (1 + odds.sum(axis=1, keepdims=True))
    residuals = probs - (panel[["status_time"]].to_numpy() == [1, 2])
    assert model.converged and np.abs(x.T @ residuals).max() < 1e-8 * len(panel)

    lgd = runs.rows(loss_models.correct_resolution_bias).lgd_time.mean()
    expected = []
    active = panel.assign(p=probs[:, 0], q=probs[:, 1]).dropna(subset="balance_time")
    active = active.query("obs_time == 60 and status_time == 0 and mat_time > 60")
    for loan in active.drop_duplicates("id").itertuples():
        m = loan.mat_time - 60
        g = 1 + loan.interest_rate_time / 400
        k = np.arange(m)
        balances = loan.balance_time * (
            (g**m - g**k) / (g**m - 1) if g > 1 else 1 - k / m
        )
        losses = (1 - loan.p - loan.q) ** k * loan.p * lgd * balances
        expected.append(
            (loan.id, m, loan.p, loan.q, lgd, losses[:4].sum(), losses.sum())
        )
    actual = runs.rows(provisions.lifetime_expected_loss)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    run_off = pd.read_parquet(output_dir / "run_off").set_index("periods_ahead")
    assert run_off.expected_loss.sum() == pytest.approx(actual.loss_lifetime.sum())
    assert run_off.expected_defaults[1] == pytest.approx(actual.pd.sum())


def test_capital_versus_losses(runs, book):
    key_cols = ["id", "obs_time"]
    losses = runs.rows(loss_models.correct_resolution_bias)
    balances = read_pandas_table(book)[[*key_cols, "balance_time"]].drop_duplicates()
    defaults = losses.drop_duplicates(key_cols).merge(balances, on=key_cols)
    lgd = losses.lgd_time.mean()
    exposures = runs.rows(extracts.attach_scores).query(
        "balance_time > 0 and 0 <= fit <= 1"
    )
    expected = []
    for t, group in exposures.drop_duplicates(key_cols).groupby("obs_time"):
        p = 1 - (1 - group.fit) ** 4
        balance = group.balance_time
        z = (
            brute.normal_quantile(p) + 0.15**0.5 * brute.normal_quantile(0.999)
        ) / 0.85**0.5
        stressed_pd = np.where(p.isin([0, 1]), p, brute.normal_cdf(z))
        defaulted = defaults[
            defaults.id.isin(group.id) & defaults.obs_time.between(t, t + 3)
        ]
        coverage = lgd * balance @ p, lgd * balance @ (stressed_pd - p)
        loss = (defaulted.balance_time * defaulted.lgd_time).sum()
        expected.append(
            (
                t,
                len(group),
                balance.sum(),
                *coverage,
                len(defaulted),
                loss,
                loss <= sum(coverage),
            )
        )
    actual = runs.rows(provisions.capital_versus_losses)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_audit_loan_histories(runs, book):
    panel = runs.rows(ingestion.merge_panel_updates)
    expected = []
    for loan_id, history in panel.sort_values("obs_time").groupby("id"):
        t, last_row = history.obs_time, history.iloc[-1]
        exits = history[(history.default_time == 1) | (history.payoff_time == 1)]
        if len(exits):
            outcome = 1 if exits.default_time.iloc[0] == 1 else 2
        else:
            outcome = 3 * (last_row.obs_time + 1 >= last_row.mat_time)
        status_code = history.default_time + 2 * history.payoff_time
        before_start = (t < history.orig_time) | (t < history.first_time)
        violations = [
            (t > exits.obs_time.min()).sum(),
            (
                (status_code == 3) | ((history.status_time - status_code).abs() > 0)
            ).sum(),
            (before_start | (t > history.mat_time) | (t > history.res_time)).sum(),
        ]
        span = t.min(), t.max(), t.max() - t.min() + 1 - len(t)
        expected.append(
            (
                loan_id,
                *span,
                exits.obs_time.min(),
                outcome,
                *violations,
                not any(violations),
            )
        )
    actual = runs.rows(ingestion.audit_loan_histories)
    output_dir = runs.root / "audit_loan_histories"
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    valid, quarantined = (
        pd.read_parquet(output_dir / name) for name in ("sound_panel", "quarantine")
    )
    assert set(valid.id) == set(actual.id[actual.passed])
    assert len(valid) + len(quarantined) == len(panel)
    assert quarantined.reasons.map(len).sum() == actual.iloc[:, 6:9].sum().sum() > 0
