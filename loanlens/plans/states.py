"""Jobs that compute state-level default rates and their principal components."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.distributions import NEGLIGIBLE_PROBABILITY
from loanlens.functions.sqltext import all_not_null
from loanlens.models.preparation import fit_state_factors, pd_candidates
from loanlens.operators.factors import (
    N_COMPONENTS,
    STATE,
    RateMatrix,
    StateComponents,
    period_table,
    without_thin_states,
)
from loanlens.operators.history import LAST_TRAIN_PERIOD, TimeSplit
from loanlens.runtime import create_local_df
from loanlens.sources.output import JobOutput
from loanlens.sources.tables import read_panel


def state_default_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the full period-by-state default rates in long format and write a wide copy."""
    matrix = _load_rate_matrix(spark, data_dir)
    JobOutput(spark, output_dir, "state_default_rates").write(
        "wide_rates", matrix.wide_table(spark)
    )
    return matrix.long_table(spark)


def state_factors(
    spark: SparkSession, data_dir: str, last_train_period: int = LAST_TRAIN_PERIOD
) -> DataFrame:
    """Reduce state default rates to five lagged factors, fitted on training periods only."""
    candidates = pd_candidates(read_panel(spark, data_dir))
    return fit_state_factors(candidates, TimeSplit(threshold=last_train_period))[1]


def state_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first five principal components of state default rates over all periods."""
    matrix = _load_rate_matrix(spark, data_dir)
    scores = StateComponents.fit(matrix).project(matrix)
    return period_table(
        spark, matrix.periods, scores, (f"pc{i + 1}" for i in range(N_COMPONENTS))
    )


def state_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-component and cumulative explained variance ratios for state default rates."""
    variances = StateComponents.fit(_load_rate_matrix(spark, data_dir)).variances
    total = sum(variances)
    ratios = cumulative_ratios = [None] * len(variances)
    if total:
        ratios = [
            v / total if v / total >= NEGLIGIBLE_PROBABILITY else 0.0 for v in variances
        ]
        cumulative_ratios = [min(v / total, 1.0) for v in accumulate(variances)]
    return create_local_df(
        spark,
        zip(range(1, len(variances) + 1), ratios, cumulative_ratios),
        "component int, variance_share double, cumulative_share double",
    )


def _load_rate_matrix(spark: SparkSession, data_dir: str) -> RateMatrix:
    panel = read_panel(spark, data_dir).filter(
        all_not_null("obs_time", "default_time", STATE)
    )
    return RateMatrix.of(without_thin_states(panel))
