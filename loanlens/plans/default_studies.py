"""Focused studies of the loan portfolio using small probability of default (PD) models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import basis
from loanlens.functions.distributions import zero_if_negligible
from loanlens.functions.scalars import logistic, row_log_loss
from loanlens.functions.sqltext import number, all_not_null
from loanlens.models.glm import (
    GlmModel,
    GlmSpec,
    fit_glms,
    fit_logit,
    score_with_selected_model,
)
from loanlens.operators import profiling
from loanlens.operators.correlation import correlations
from loanlens.operators.economics import PROPERTY_FLOOR, with_liquidity_and_equity
from loanlens.operators.history import (
    LAST_CRISIS_PERIOD,
    LAST_TRAIN_PERIOD,
    LATEST_PERIOD,
    TimeSplit,
    select_backtest_window,
)
from loanlens.operators.sampling import with_ordered_folds
from loanlens.operators.scaling import OutlierBounds
from loanlens.operators.woe import WoeEncoder
from loanlens.plans.conventions import LTV_EDGES, LTV_KNOTS, TARGET
from loanlens.runtime import cached, create_local_df, run_concurrently
from loanlens.sources.schemas import PANEL_KEY
from loanlens.sources.tables import read_panel
from loanlens.validation.report import holdout_metrics

LINKS = ("logit", "probit")
SIGNIFICANCE = 0.05


def fico_holdout_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a FICO logit on pre-crisis data and measure its underprediction during the crisis."""
    df = select_backtest_window(
        read_panel(spark, data_dir).filter(all_not_null(TARGET, "fico_orig_time"))
    )
    model = fit_logit(
        df.filter("split = 'train'"), TARGET, ["fico_orig_time"], tabulate=True
    )
    intercept, slope = map(number, model.coefficients)
    return (
        model.transform(df)
        .groupBy("split")
        .agg(
            F.count("*").alias("n"),
            F.avg(TARGET).alias("default_rate"),
            F.avg("fit").alias("mean_pd"),
        )
        .selectExpr("*", f"{intercept} AS intercept", f"{slope} AS slope")
    )


def cross_validate_logit(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate the FICO logit on stratified, unshuffled folds of the training set."""
    panel = read_panel(spark, data_dir).select(*PANEL_KEY, TARGET, "fico_orig_time")
    train_df = panel.filter(all_not_null(TARGET, "fico_orig_time")).filter(
        TimeSplit().is_train()
    )
    folds_df = with_ordered_folds(train_df, TARGET, PANEL_KEY, folds)
    specs = [
        GlmSpec(["fico_orig_time"], where=f"fold != {fold}") for fold in range(folds)
    ]
    models = dict(enumerate(fit_glms(folds_df, TARGET, specs, tabulate=True)))
    return (
        folds_df.withColumn("fit", score_with_selected_model("fold", models))
        .groupBy("fold")
        .agg(
            F.count("*").alias("n"),
            F.sum(TARGET).alias("defaults"),
            (-F.avg(row_log_loss("fit", TARGET))).alias("neg_log_loss"),
        )
    )


def feature_choice_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between FICO score and loan-to-value (LTV) by out-of-time log loss."""
    features = ["fico_orig_time", "ltv_time"]
    panel = read_panel(spark, data_dir).filter(
        all_not_null("obs_time", TARGET, *features)
    )
    df = TimeSplit().label(panel)
    specs = [GlmSpec([name]) for name in features]
    models = dict(zip(features, fit_glms(df.filter("split = 'train'"), TARGET, specs)))
    coefficients_df = create_local_df(
        spark,
        [(name, model.n, *model.coefficients) for name, model in models.items()],
        "feature string, n_train bigint, intercept double, slope double",
    )
    scored_df = (
        df.filter("split = 'test'")
        .withColumns(
            {name: logistic(model.linear_predictor()) for name, model in models.items()}
        )
        .unpivot(TARGET, features, "feature", "fit")
    )
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("log_loss"), "feature"))
    return coefficients_df.join(
        holdout_metrics(scored_df, TARGET, ["feature"]), "feature", "left"
    ).select(
        *("feature", "n_train", F.expr("coalesce(n, 0) AS n_test")),
        *("intercept", "slope", "auc", "log_loss", (rank == 1).alias("chosen")),
    )


def compare_ltv_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fitted and observed default rates for four encodings of winsorised LTV.

    The encodings are a cubic polynomial, a linear spline, band dummies and weight of evidence.
    Single-class bands have no finite fit under the last two and fall back to their observed rate.
    """
    panel = read_panel(spark, data_dir)
    winsorized_ltv = OutlierBounds.fit(panel, "ltv_time").winsorized()
    powers = basis.powers("x", 3)
    splines = basis.absolute_splines("x", LTV_KNOTS)
    df = panel.filter(all_not_null(TARGET)).select(TARGET, winsorized_ltv.alias("x"))
    df = df.withColumns(
        {**powers, **splines, "band": basis.left_closed_bin("x", LTV_EDGES)}
    )
    specs = [GlmSpec(list(powers)), GlmSpec(["power_1", *splines])]
    (polynomial_model, spline_model), band_probs_df = run_concurrently(
        spark, lambda: fit_glms(df, TARGET, specs), lambda: _fit_band_probabilities(df)
    )
    return (
        df.groupBy("band")
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean_ltv"),
            F.avg(TARGET).alias("default_rate"),
            F.avg(logistic(polynomial_model.linear_predictor())).alias("pd_polynomial"),
            F.avg(logistic(spline_model.linear_predictor())).alias("pd_spline"),
        )
        .join(band_probs_df, "band", "left")
        .withColumns(
            {c: F.coalesce(c, "default_rate") for c in ("pd_category", "pd_woe")}
        )
    )


def liquidity_logit_probit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of liquidity on default under logit and probit links, with z-tests."""
    logit_df, probit_df = (
        model.summary(spark).select(F.lit(model.link).alias("link"), "*")
        for model in _fit_liquidity_models(_load_liquidity_data(spark, data_dir))
    )
    return logit_df.union(probit_df).withColumns(
        {
            "p_value": zero_if_negligible("p_value"),
            "deviance": F.expr("-2 * log_likelihood"),
        }
    )


def compare_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logit and probit probabilities with each other and with the observed defaults."""
    columns = [TARGET, *LINKS]
    with cached(_load_liquidity_data(spark, data_dir)) as df:
        logit_model, probit_model = _fit_liquidity_models(df)
        scored_df = probit_model.transform(logit_model.transform(df, "logit"), "probit")
        summary_df, corr_df = run_concurrently(
            spark,
            lambda: profiling.describe(scored_df, columns),
            lambda: correlations(scored_df, columns),
        )
    corr_matrix = (
        corr_df.groupBy("feature_a").pivot("feature_b", columns).max("correlation")
    )
    corr_matrix = corr_matrix.toDF(
        "series", "corr_default", "corr_logit", "corr_probit"
    )
    return summary_df.withColumnRenamed("feature", "series").join(corr_matrix, "series")


def stability_test(
    spark: SparkSession,
    data_dir: str,
    last_calm_period: int = LAST_TRAIN_PERIOD,
    last_crisis_period: int = LAST_CRISIS_PERIOD,
) -> DataFrame:
    """Test the house-price logit for a structural break in intercept and slope during the crisis.

    ``crisis_coef`` holds the intercept and slope after adding their crisis shifts.
    """
    df = (
        select_backtest_window(
            read_panel(spark, data_dir), last_calm_period, last_crisis_period
        )
        .withColumn("time_dummy", F.expr("int(split = 'test')"))
        .withColumn("interact_hpi", F.expr("hpi_time * time_dummy"))
    )
    model = fit_logit(
        df, TARGET, ["hpi_time", "time_dummy", "interact_hpi"], tabulate=True
    )
    intercept_shift, slope_shift = map(number, model.coefficients[2:])
    return model.summary(spark).select(
        *("term", "n", "coef", "std_err", "z"),
        zero_if_negligible("p_value").alias("p_value"),
        F.expr(f"p_value < {SIGNIFICANCE}D AS significant"),
        F.expr(
            f"""coef + CASE term WHEN 'intercept' THEN {intercept_shift}
                                 WHEN 'hpi_time' THEN {slope_shift} END AS crisis_coef"""
        ),
    )


def house_price_scenarios(
    spark: SparkSession,
    data_dir: str,
    latest_period: int = LATEST_PERIOD,
    max_hpi: float = 250.0,
    scenarios: int = 50,
) -> DataFrame:
    """Project active-loan defaults per house-price scenario with pre-crisis and crisis models."""
    panel = read_panel(spark, data_dir)
    specs = [
        GlmSpec(["hpi_time"], where=f"split = '{split}'") for split in ("train", "test")
    ]
    active_loans_df = panel.filter(f"obs_time = {latest_period} AND status_time = 0")
    active_loans_df = active_loans_df.groupBy("id").agg(
        F.max("balance_time").alias("balance")
    )
    (pre_crisis_model, crisis_model), (loan_count, total_balance) = run_concurrently(
        spark,
        lambda: fit_glms(select_backtest_window(panel), TARGET, specs, tabulate=True),
        active_loans_df.selectExpr("count(*)", "coalesce(sum(balance), 0)").first,
    )
    hpi_levels = [(i, max_hpi * i / (scenarios - 1)) for i in range(scenarios)]
    scenarios_df = create_local_df(spark, hpi_levels, "scenario int, hpi_time double")
    return (
        crisis_model.transform(
            pre_crisis_model.transform(scenarios_df, "pre_crisis"), "crisis"
        )
        .unpivot(["scenario", "hpi_time"], ["pre_crisis", "crisis"], "regime", "pd")
        .selectExpr(
            *("regime", "scenario", "hpi_time AS hpi", "pd", f"{loan_count}L AS loans"),
            f"pd * {loan_count} AS expected_defaults",
            f"pd * {number(total_balance)} AS defaulting_balance",
        )
    )


def _load_liquidity_data(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_liquidity_and_equity(read_panel(spark, data_dir), PROPERTY_FLOOR)
    return df.filter(all_not_null(TARGET, "cep_time")).select(TARGET, "cep_time")


def _fit_liquidity_models(df: DataFrame) -> list[GlmModel]:
    return fit_glms(df, TARGET, [GlmSpec(["cep_time"], link=link) for link in LINKS])


def _fit_band_probabilities(train_df: DataFrame) -> DataFrame:
    """Fit dummy-encoded and WOE-encoded logits and return their PDs for bands with both classes."""
    encoder = WoeEncoder.fit(train_df, TARGET, {"band": None})
    bands = [
        e.bin for e in encoder.codings[0].evidence if e.defaults and e.non_defaults
    ]
    dummy_cols = {f"band_{band}": F.expr(f"int(band = {band})") for band in bands[1:]}

    def encode_bands(df: DataFrame) -> DataFrame:
        return encoder.transform(df.filter(F.col("band").isin(bands))).withColumns(
            dummy_cols
        )

    specs = [GlmSpec(list(dummy_cols)), GlmSpec(["band_woe"])]
    category_model, woe_model = fit_glms(
        encode_bands(train_df), TARGET, specs, tabulate=True
    )
    bands_df = encode_bands(
        create_local_df(train_df.sparkSession, zip(bands), "band int")
    )
    bands_df = woe_model.transform(
        category_model.transform(bands_df, "pd_category"), "pd_woe"
    )
    return bands_df.select("band", "pd_category", "pd_woe")
