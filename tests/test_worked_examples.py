"""Test row-level jobs on small synthetic inputs against hand-calculated results."""

import math

import pandas as pd
import pytest

from loanlens.plans import extracts, features, ingestion, loss_models, score_checks
from tests.books import add_file
from tests.support import assert_same_rows

# A principal of 210 at 10% per period amortizes in two payments of 121, with a balance of 110
# after the first payment.
BASE_LOAN = {
    "obs_time": 11,
    "orig_time": 10,
    "first_time": 11,
    "mat_time": 12,
    "balance_orig_time": 210.0,
    "interest_rate_time": 40.0,
    "ltv_orig_time": 70.0,
    "balance_time": 80.0,
    "ltv_time": 125.0,
    "fico_orig_time": 700,
    "default_time": 0,
}
EARLY = pd.Timestamp("2001-01-01", tz="UTC")
LATE = pd.Timestamp("2002-01-01", tz="UTC")
SCORE_COLUMNS = ["id", "obs_time", "model_name", "fit", "outcome", "recorded_at"]


@pytest.fixture
def check(spark, tmp_path):
    """Run a job on the given tables and compare the selected columns with the expected rows."""

    def assert_job_output(
        job, columns: str, expected: list[tuple], **tables: pd.DataFrame
    ) -> None:
        for name, df in tables.items():
            add_file(tmp_path, name, df)
        actual = job(spark, str(tmp_path)).select(*columns.split())
        assert_same_rows(actual, pd.DataFrame(expected, columns=columns.split()))

    return assert_job_output


def make_loans(*overrides: dict) -> pd.DataFrame:
    """Build one row per dict of ``BASE_LOAN`` overrides, with default ids starting at 1."""
    return pd.DataFrame(
        [
            {"id": i, **BASE_LOAN, **fields}
            for i, fields in enumerate(overrides, start=1)
        ]
    )


def scores(*rows: tuple) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=SCORE_COLUMNS)


def test_economic_features(check):
    panel = make_loans(
        {},
        {"id": 1},
        {"obs_time": 41, "orig_time": 40, "mat_time": 42, "first_time": 0},
        {"obs_time": -5, "orig_time": -5, "mat_time": -3, "first_time": None},
        *(
            {name: 0}
            for name in ("interest_rate_time", "balance_orig_time", "ltv_orig_time")
        ),
        *({name: None} for name in BASE_LOAN if name != "first_time"),
        {"mat_time": 10},
    )
    base_row = (1, 121, 110, 300, 0.1, -0.25, 1, 0, 1, 1, 10, 100)
    expected = [
        *(base_row, base_row),
        (3, 121, 110, 300, 0.1, -0.25, 40, 39, 39, 1600, 30, 900),
        (4, 121, 210, 300, 13 / 30, -0.25, None, None, None, None, 0, 0),
    ]
    columns = """id annuity balance_scheduled_time property_orig_time cep_time equity_time
                 age age_1 age_1f age2 vintage vintage2"""
    check(features.economic_features, columns, expected, loan_panel=panel)


def test_amortization_schedule(check):
    terms = make_loans(
        {"mat_time_observed": 11},
        {"mat_time_observed": 10},
        {"interest_rate_time": 0, "mat_time": 11, "mat_time_observed": 11},
        {"mat_time": 10},
        {"orig_time": None},
    )
    expected = [
        *((1, 10, 121, 210, 231, 210), (1, 11, 121, 110, 231, 0)),
        *((2, 10, 121, 210, None, None), (2, 11, 121, 110, None, None)),
        (3, 10, None, None, None, None),
    ]
    columns = "id obs_time annuity balance_scheduled annuity_observed balance_observed"
    check(features.amortization_schedule, columns, expected, loan_terms=terms)


def test_reindex_ltv(check):
    macro = pd.DataFrame({"obs_time": [9, 10, 11], "hpi": [0.0, 150.0, 200.0]})
    panel = make_loans(
        {}, {"obs_time": 12}, {"orig_time": 9}, {"obs_time": 9}, {"ltv_orig_time": 0}
    )
    expected = [
        (1, 400, 20),
        (2, None, None),
        (3, None, None),
        (4, 0, None),
        (5, None, None),
    ]
    tables = {"loan_panel": panel, "macro_periods": macro}
    check(features.reindex_ltv, "id house_value ltv_revised", expected, **tables)


def test_macro_lags_skip_missing_periods_and_preserve_nulls(check):
    macro = pd.DataFrame({"obs_time": [5, 1, 2], "gdp": [5.5, 1.5, None]})
    panel = make_loans(
        *({"obs_time": t} for t in (1, 2, 3, 5, None)), {"id": 2, "obs_time": 2}
    )
    expected = [(2, 1, 1.5), (2, 1, 1.5), (4, 2, None)]
    tables = {"loan_panel": panel, "macro_periods": macro}
    check(extracts.attach_lagged_macro, "id lag_time gdp_1", expected, **tables)


COMPETING_SCORES = scores(
    (1, 11, "champion", 0.9, 0, EARLY),
    (1, 11, "champion", 0.2, 0, LATE),
    (1, 11, "champion", 0.3, None, LATE),
    (1, 11, "rating_grades", 0.5, 0, EARLY),
    (2, 11, "champion", 0.4, 0, EARLY),
    (2, 11, "champion", None, 0, LATE),
    (3, None, "champion", 0.1, 0, LATE),
    (4, 11, "Champion", 0.1, 0, LATE),
    (4, 11, "challenger", 0.6, 0, LATE),
    (8, 11, "rating_grades", 0.5, 0, LATE),
    (9, 11, "champion", 0.7, 0, LATE),
)


def test_attach_scores_selects_latest_and_breaks_ties_by_highest_score(check):
    panel = make_loans({}, {}, {"obs_time": None}, {}, {"id": 1})
    expected = [(1, 0.3), (1, 0.3), (2, 0.4)]
    check(
        extracts.attach_scores,
        "id fit",
        expected,
        loan_panel=panel,
        pd_scores=COMPETING_SCORES,
    )


def test_align_model_scores_excludes_grade_only_keys(check):
    expected = [(1, 0.3, None, 0.5), (2, 0.4, None, None), (4, None, 0.6, None)]
    expected.append((9, 0.7, None, None))
    columns = "id champion_fit challenger_fit grade_fit"
    check(extracts.align_model_scores, columns, expected, pd_scores=COMPETING_SCORES)


def test_merge_upserts_latest_update_and_breaks_ties_by_update_id(check):
    updates = make_loans(
        {"id": 1, "update_id": 9, "received_at": EARLY, "ltv_time": 1.0},
        {"id": 1, "update_id": 3, "received_at": LATE, "ltv_time": None},
        {"id": 1, "update_id": 2, "received_at": LATE, "ltv_time": 3.0},
        {"id": 7, "update_id": 4, "received_at": EARLY, "ltv_time": 4.0},
        {"id": 8, "update_id": 5, "received_at": LATE, "obs_time": None},
    )
    tables = {"loan_panel": make_loans({}, {}, {"id": 2}), "panel_updates": updates}
    check(
        ingestion.merge_panel_updates,
        "id ltv_time",
        [(1, None), (2, 125), (7, 4)],
        **tables,
    )


def test_impute_fico(check):
    pairs = [(399, 100.25), (400, 100), (600, 50), (800, 0), (None, 25), (None, None)]
    panel = make_loans(
        *({"fico_orig_time": fico, "ltv_time": ltv} for fico, ltv in pairs)
    )
    expected = [
        (band, *[fico] * 3) for band, fico in ((0, 399), (1, 400), (5, 600), (9, 800))
    ]
    expected += [(0, 627.524, 500, 700), (0, 627.524, 500, None)]
    columns = "fico_band fico_constant fico_median fico_regression"
    check(features.impute_fico, columns, expected, loan_panel=panel)


def test_prime_extract(check):
    pairs = [
        (800, 71.125),
        (801, 95.0),
        (850, 95.001),
        (800, None),
        (799, 99.0),
        (None, 99.0),
    ]
    panel = make_loans(
        *({"fico_orig_time": fico, "ltv_time": ltv} for fico, ltv in pairs)
    )
    expected = [(1, 71.12, 0), (2, 95, 0), (3, 95, 1), (4, None, 0)]
    check(extracts.prime_extract, "id ltv_rounded high_ltv", expected, loan_panel=panel)


def test_duplicate_watchlist_entries_do_not_duplicate_history(check):
    watchlist = pd.DataFrame({"entry_id": range(4), "id": [1, 1, None, 99]})
    tables = {"loan_panel": make_loans({}, {}), "watchlist": watchlist}
    check(
        extracts.watchlist_histories,
        "id cep_time equity_time",
        [(1, 3e-4, -0.25)],
        **tables,
    )


def test_feature_scaling_is_fitted_on_training_periods_only(check):
    panel = make_loans(
        {"fico_orig_time": 600, "ltv_time": 50.0, "balance_time": math.e},
        {"fico_orig_time": 800, "ltv_time": 70.0, "balance_time": 0.0, "obs_time": 26},
        {
            "fico_orig_time": 450,
            "ltv_time": 90.0,
            "ltv_orig_time": 72.5,
            "obs_time": 27,
        },
    )
    expected = [
        (-1, 0, 0, 0.6, 1),
        (1, 0, 1, 0.8, None),
        (-2.5, 2.5, 2, 0.45, math.log(80)),
    ]
    columns = "z_fico z_ltv_orig ltv_minmax fico_decimal balance_log"
    check(features.scale_features, columns, expected, loan_panel=panel)


def test_ltv_basis_terms(check):
    expected = [
        (None, 0, 0, 80, 120, 0, [0] * 14),
        (1000, 0, 0, 80, 120, 1, [1] + [0] * 13),
        (150**3, 70, 30, 150, 150, 14, [0] * 13 + [1]),
    ]
    columns = (
        "power_3 relative_80 relative_120 absolute_80 absolute_120 band band_dummies"
    )
    panel = make_loans(*({"ltv_time": ltv} for ltv in (None, 10.0, 150.0)))
    check(features.ltv_basis_terms, columns, expected, loan_panel=panel)


def test_recalibration_scales_odds(check):
    # Recalibrating from a 50% default rate to 5% divides all odds by 19.
    rows = [
        ("a", 0.5, 1),
        ("a", 0.95, 0),
        ("a", 0.0, None),
        ("a", 1.0, None),
        ("a", -0.1, None),
    ]
    rows += [("a", None, 1), ("b", 0.5, 0), ("b", 1.0, 0)]
    scores_df = scores(*((i, 1, *row, EARLY) for i, row in enumerate(rows)))
    expected = [(0, 0.05), (1, 0.5), (2, 0), (3, 1), (4, None), (6, None), (7, None)]
    check(
        score_checks.recalibrate_scores, "id fit_target", expected, pd_scores=scores_df
    )


def test_default_count_distribution(check):
    rows = [(1, 0.5)] * 3 + [(1, 0.0), (2, 1.0), (2, 1.5), (None, 0.5)]
    scores_df = scores(*((1, t, "rating_grades", fit, None, EARLY) for t, fit in rows))
    expected = [
        (1, 0.5, k, cdf, 1 - cdf) for k, cdf in enumerate([1 / 8, 4 / 8, 7 / 8])
    ]
    expected += [(1, 0.0, 0, 1, 0), (2, 1.0, 0, 0, 1)]
    columns = "obs_time grade_pd default_count cdf upper_tail"
    check(
        score_checks.default_count_distribution, columns, expected, pd_scores=scores_df
    )


WORKOUTS = make_loans(
    *(
        {
            "default_time": 1,
            "obs_time": t,
            "res_time": end,
            "lgd_time": lgd,
            "state_orig_time": state,
        }
        for t, end, lgd, state in [
            *(
                (10, 9, -0.1, "CA"),
                (10, 12, 0.2, "AK"),
                (10, 40, 1.4, "ca"),
                (10, 30, None, None),
            ),
            *((41, None, 0.5, "CA"), (59, None, None, "CA"), (None, 12, 0.9, "ZZ")),
        ]
    )
)


def test_workout_curve(check):
    expected = [(-1, 1, 3, 0.5), (2, 1, 2, 0.8), (20, 1, 1, 1.4)]
    columns = "workout_length n tail_n tail_mean"
    check(loss_models.workout_lgd_curve, columns, expected, loan_panel=WORKOUTS)


def test_imputes_unresolved_lgd_with_mean_of_longer_workouts(check):
    expected = [
        (i + 1, lgd, i > 3) for i, lgd in enumerate([-0.1, 0.2, 1.4, None, 1.4, 0.8])
    ]
    check(
        loss_models.correct_resolution_bias,
        "id lgd_time imputed",
        expected,
        loan_panel=WORKOUTS,
    )


def test_prepare_lgd_data_corrects_resolution_bias_before_clipping(check):
    expected = [
        *(
            (1, "train", 0.0001, [1, 0]),
            (2, "train", 0.2, [0, 0]),
            (3, "train", 0.9999, [0, 1]),
        ),
        *(
            (4, "train", None, [0, 0]),
            (5, "test", 0.9999, [1, 0]),
            (6, "test", 0.8, [1, 0]),
        ),
    ]
    columns = "id split lgd_time state_dummies"
    check(loss_models.prepare_lgd_data, columns, expected, loan_panel=WORKOUTS)
