"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from loanlens.plans import (
    estimation,
    estimation_sql,
    extracts,
    extracts_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    loss_models,
    loss_models_sql,
    profiles,
    profiles_sql,
    score_checks,
    score_checks_sql,
    screening,
    screening_sql,
    states,
    states_sql,
)
from loanlens.streaming import monitors, monitors_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingestion.merge_panel_updates: ingestion_sql.MERGED_PANEL,
    ingestion.sorted_panel_export: ingestion_sql.NUMBERED_PANEL,
    extracts.prime_extract: extracts_sql.PRIME_BORROWERS,
    extracts.watchlist_histories: extracts_sql.WATCHLIST_HISTORIES,
    extracts.attach_lagged_macro: extracts_sql.PANEL_WITH_LAGGED_MACRO,
    extracts.attach_scores: extracts_sql.PANEL_WITH_CHAMPION_SCORES,
    extracts.align_model_scores: extracts_sql.ALIGNED_SCORES,
    profiles.panel_info: profiles_sql.COLUMN_COMPLETENESS,
    profiles.describe_features: profiles_sql.FEATURE_SUMMARIES,
    profiles.origination_crosstab: profiles_sql.ORIGINATION_COUNTS,
    profiles.period_risk_trend: profiles_sql.RISK_BY_PERIOD,
    profiles.default_rate_by_time_vintage_age: profiles_sql.DEFAULT_RATES_BY_DIMENSION,
    profiles.liquidity_equity_quartiles: profiles_sql.LIQUIDITY_AND_EQUITY_SPREAD,
    profiles.correlation_matrix: profiles_sql.FEATURE_CORRELATIONS,
    profiles.band_profiles: profiles_sql.DEFAULT_RATES_BY_BAND,
    features.economic_features: features_sql.ECONOMIC_FEATURES,
    features.reindex_ltv: features_sql.REINDEXED_LTV,
    features.amortization_schedule: features_sql.REPAYMENT_SCHEDULES,
    features.impute_fico: features_sql.FILLED_CREDIT_SCORES,
    features.treat_ltv_outliers: features_sql.WINSORIZED_LTV,
    features.scale_features: features_sql.SCALED_FEATURES,
    features.ltv_basis_terms: features_sql.LTV_BASIS_TERMS,
    screening.woe_table: screening_sql.WEIGHTS_OF_EVIDENCE,
    screening.woe_encode: screening_sql.ENCODED_PANEL,
    screening.information_value_ranking: screening_sql.INFORMATION_VALUES,
    screening.woe_correlation: screening_sql.WEIGHT_CORRELATIONS,
    states.state_default_rates: states_sql.STATE_RATE_MATRIX,
    loss_models.workout_lgd_curve: loss_models_sql.LOSS_BY_WORKOUT_LENGTH,
    loss_models.correct_resolution_bias: loss_models_sql.CORRECTED_LOSSES,
    loss_models.prepare_lgd_data: loss_models_sql.PREPARED_DEFAULTS,
    estimation.loss_profiles: estimation_sql.LOSS_PROFILES,
    estimation.descend_linear: estimation_sql.LINEAR_DESCENT_PATH,
    estimation.descend_logistic: estimation_sql.LOGISTIC_DESCENT_PATH,
    score_checks.confusion_by_threshold: score_checks_sql.CONFUSION_MATRICES,
    score_checks.classification_report: score_checks_sql.CLASS_SCORES,
    score_checks.roc_curve: score_checks_sql.ROC_POINTS,
    score_checks.portfolio_auc: score_checks_sql.AUC_BY_PORTFOLIO,
    score_checks.default_count_distribution: score_checks_sql.DEFAULT_COUNT_PROBABILITIES,
    score_checks.calibration_curve: score_checks_sql.CALIBRATION_BINS,
    score_checks.real_fit_by_period: score_checks_sql.FIT_AND_OUTCOME_BY_PERIOD,
    score_checks.fit_histogram: score_checks_sql.FIT_DENSITIES,
    score_checks.information_measures: score_checks_sql.INFORMATION_MEASURES,
    score_checks.recalibrate_scores: score_checks_sql.RECALIBRATED_SCORES,
    monitors.stream_default_rates: monitors_sql.RATES_BY_PERIOD_AND_STATE,
    monitors.stream_calibration_monitor: monitors_sql.CALIBRATION_BY_PERIOD,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, book, job):
    assert_same_rows(runs.rows(job), run_sql(book, SQL_BY_JOB[job]))
