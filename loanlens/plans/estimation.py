"""Model estimation jobs: an OLS summary, loss curves and gradient descent paths."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.models.descent import MeanLoss, cross_entropy, squared_error
from loanlens.models.linear import LeastSquares, LinearModel
from loanlens.operators.resolution import realised_losses
from loanlens.plans.conventions import TARGET
from loanlens.runtime import create_local_df
from loanlens.sources.tables import read_panel

_PROFILE_SCHEMA = "loss string, candidate int, beta double, n bigint, cost double"
_PATH_SCHEMA = "step int, beta double, cost double"


def ols_current_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress current loan-to-value (LTV) on origination LTV and GDP growth.

    All estimates are null if the terms are collinear or there are no residual degrees of freedom.
    """
    features = ["ltv_orig_time", "gdp_time"]
    model = LeastSquares(read_panel(spark, data_dir), "ltv_time", features).ordinary()
    if None in model.std_errors:
        null_estimates = [None] * len(model.terms)
        model = LinearModel(features, model.n, null_estimates, null_estimates)
    return model.summary(spark)


def loss_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the loss functions of two single-coefficient models over a coefficient grid.

    The models regress realised LGD on LTV (``mse``) and default on credit score
    (``cross_entropy``), both without an intercept.
    """

    def evaluate_grid(
        name: str, loss: MeanLoss, candidates: range, scale: int
    ) -> list[tuple]:
        betas = [candidate / scale for candidate in candidates]
        costs = loss.profile(betas)
        return [
            (name, c, beta, loss.n, cost)
            for c, beta, cost in zip(candidates, betas, costs)
        ]

    panel = read_panel(spark, data_dir)
    rows = evaluate_grid("mse", _build_lgd_objective(panel), range(100), 100)
    with cross_entropy(panel, TARGET, "fico_orig_time") as loss:
        rows += evaluate_grid("cross_entropy", loss, range(-10, 10), 1000)
    return create_local_df(spark, rows, _PROFILE_SCHEMA)


def descend_linear(
    spark: SparkSession,
    data_dir: str,
    start: float = 0.1,
    rate: float = 0.01,
    steps: int = 1000,
) -> DataFrame:
    """Regress realised LGD on LTV by fixed-step gradient descent; return every iteration."""
    path = _build_lgd_objective(read_panel(spark, data_dir)).descend(start, rate, steps)
    return create_local_df(spark, path, _PATH_SCHEMA)


def descend_logistic(
    spark: SparkSession,
    data_dir: str,
    start: float = -0.02,
    rate: float = 1e-5,
    steps: int = 1000,
) -> DataFrame:
    """Regress default on credit score by fixed-step gradient descent; return every iteration."""
    with cross_entropy(read_panel(spark, data_dir), TARGET, "fico_orig_time") as loss:
        return create_local_df(spark, loss.descend(start, rate, steps), _PATH_SCHEMA)


def _build_lgd_objective(panel: DataFrame) -> MeanLoss:
    lgd_df = realised_losses(panel).selectExpr(
        "lgd_time", "ltv_time / 100 AS ltv_ratio"
    )
    return squared_error(lgd_df, "lgd_time", "ltv_ratio")
