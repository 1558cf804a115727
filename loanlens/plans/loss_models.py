"""Jobs for loss given default (LGD) bias correction, data preparation and modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.basis import chebyshev_terms
from loanlens.functions.scalars import LOSS_BOUNDS, clamp
from loanlens.functions.sqltext import all_not_null
from loanlens.models.linear import LeastSquares
from loanlens.models.preparation import LGD_FEATURES, LgdPreparation
from loanlens.operators.history import (
    LAST_TRAIN_PERIOD,
    LATEST_PERIOD,
    TimeSplit,
    select_backtest_window,
)
from loanlens.operators.resolution import (
    impute_unresolved_losses,
    realised_losses,
    workout_curve,
)
from loanlens.operators.scaling import OutlierBounds, Scaler
from loanlens.plans.conventions import PENALTY_WEIGHTS
from loanlens.runtime import checkpoint, create_local_df
from loanlens.sources.output import JobOutput
from loanlens.sources.schemas import PANEL_KEY
from loanlens.sources.tables import read_panel
from loanlens.validation.report import write_report

LOSS_FEATURES = (
    "ltv_time",
    "interest_rate_time",
    "fico_orig_time",
    "retype_co_orig_time",
    "retype_pu_orig_time",
    "gdp_time",
)


def workout_lgd_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate LGD by workout length, including the mean LGD of workouts at least that long."""
    return workout_curve(read_panel(spark, data_dir).filter("default_time = 1"))


def correct_resolution_bias(
    spark: SparkSession, data_dir: str, latest_period: int = LATEST_PERIOD
) -> DataFrame:
    """Impute the LGD of unresolved defaults from resolved workouts that lasted at least as long."""
    defaults = read_panel(spark, data_dir).filter("default_time = 1")
    imputed_df = impute_unresolved_losses(defaults, latest_period=latest_period)
    return imputed_df.select(*PANEL_KEY, "res_time", "lgd_time", "imputed")


def prepare_lgd_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_column: str = "obs_time",
    threshold: float = LAST_TRAIN_PERIOD,
    preparation_path: str | None = None,
) -> DataFrame:
    """Build and write train and test tables for LGD models from the defaults in the raw panel.

    LGD is imputed for unresolved workouts and bounded to (0, 1). Scaling parameters and state
    levels are saved to ``preparation.json``. Pass that file as ``preparation_path`` to reuse them.
    """
    panel = read_panel(spark, data_dir)
    if preparation_path:
        preparation = LgdPreparation.load(spark, preparation_path)
        lgd_df = preparation.transform(panel)
    else:
        preparation, lgd_df = LgdPreparation.fit_transform(
            panel, TimeSplit(split_column, threshold)
        )
    output = JobOutput(spark, output_dir, "prepare_lgd_data")
    output.save("preparation.json", preparation)
    return output.write_splits(lgd_df)


def backtest_lgd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_train_period: int = LAST_TRAIN_PERIOD,
    ridge_weight: float = 1.0,
) -> DataFrame:
    """Backtest an LGD model: prepare defaults, fit on training periods and evaluate both splits.

    The ridge penalty keeps coefficients identifiable for states with few or no training defaults.
    """
    panel = read_panel(spark, data_dir)
    preparation, lgd_df = LgdPreparation.fit_transform(
        panel, TimeSplit(threshold=last_train_period)
    )
    output = JobOutput(spark, output_dir, "backtest_lgd")
    states = preparation.states.values[1:]
    dummies = {
        f"state_{i + 1}": F.expr(f"get(state_dummies, {i})") for i in range(len(states))
    }
    lgd_df = (
        output.write_splits(lgd_df)
        .filter(all_not_null("lgd_time", *LGD_FEATURES))
        .withColumns(dummies)
    )

    solver = LeastSquares(
        lgd_df.filter("split = 'train'"), "lgd_time", [*LGD_FEATURES, *dummies]
    )
    model = solver.penalized(l2=ridge_weight)
    scores = lgd_df.select(
        *PANEL_KEY, "split", "lgd_time", model.prediction().alias("fit")
    )
    scores = scores.withColumn("fit", clamp("fit", *LOSS_BOUNDS))
    scores = output.write("scores", scores.withColumnRenamed("lgd_time", "outcome"))

    output.save("preparation.json", preparation)
    output.save("model.json", model)
    terms = ["intercept", *LGD_FEATURES, *(f"state={state}" for state in states)]
    coefficients = create_local_df(
        spark, zip(terms, model.coefficients), "term string, coef double"
    )
    output.write("coefficients", coefficients)
    metrics = write_report(output, scores, ["split"], continuous=True)
    return metrics.select(
        "split", "n", "mean_outcome", "mean_fit", "rmse", "r2", "r2_ols"
    )


def penalized_lgd(
    spark: SparkSession, data_dir: str, penalty_weights: Sequence[int] = PENALTY_WEIGHTS
) -> DataFrame:
    """Fit lasso and ridge regressions of realised LGD on standardised features."""
    lgd_df = realised_losses(read_panel(spark, data_dir)).filter(
        all_not_null(*LOSS_FEATURES)
    )
    scaler = Scaler.fit(lgd_df, LOSS_FEATURES)
    solver = LeastSquares(scaler.transform(lgd_df), "lgd_time", scaler.outputs)
    models = {
        ("lasso", weight): solver.penalized(l1=weight) for weight in penalty_weights
    }
    models |= {
        ("ridge", weight): solver.penalized(l2=weight) for weight in penalty_weights
    }
    return create_local_df(
        spark,
        [
            (*penalty, term, coefficient, model.objective)
            for penalty, model in models.items()
            for term, coefficient in zip(
                ("intercept", *LOSS_FEATURES), model.coefficients
            )
        ],
        "penalty string, penalty_weight int, term string, coef double, objective double",
    )


def degree_sweep(
    spark: SparkSession, data_dir: str, degrees: Sequence[int] = (1, 3, 20)
) -> DataFrame:
    """Compare the MSE of polynomial regressions of LGD on LTV to show under- and overfitting.

    The MSE is null unless the number of distinct winsorised training LTVs exceeds the degree.
    """
    lgd_df = select_backtest_window(
        realised_losses(read_panel(spark, data_dir)).filter(all_not_null("ltv_time"))
    )
    lgd_df = checkpoint(lgd_df.select("split", "ltv_time", "lgd_time"))
    train_df = lgd_df.filter("split = 'train'")
    bounds = OutlierBounds.fit(train_df, "ltv_time")
    n_distinct = (
        train_df.select(bounds.winsorized()).distinct().limit(max(degrees) + 1).count()
    )
    terms = chebyshev_terms(
        "ltv_time", bounds.low or 0.0, bounds.high or 0.0, max(degrees)
    )
    solver = LeastSquares(train_df.withColumns(terms), "lgd_time", list(terms))

    def mean_squared_error(degree: int):
        prediction = (
            solver.ordinary(degree).prediction() if n_distinct > degree else F.lit(None)
        )
        return F.avg(F.pow(prediction - F.col("lgd_time"), 2)).alias(f"mse_{degree}")

    mse_exprs = map(mean_squared_error, degrees)
    return (
        lgd_df.withColumns(terms)
        .groupBy("split")
        .agg(F.count("*").alias("n"), *mse_exprs)
    )
