"""Jobs that derive, impute, winsorise and scale features."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import basis
from loanlens.functions.distributions import normal_cdf, normal_quantile
from loanlens.functions.scalars import log_odds, logistic
from loanlens.functions.sqltext import all_not_null
from loanlens.operators.economics import (
    ECONOMIC_COLUMNS,
    amortize,
    build_economic_features,
    with_indexed_ltv,
)
from loanlens.operators.history import LAST_TRAIN_PERIOD, TimeSplit
from loanlens.operators.imputation import Imputer
from loanlens.operators.sampling import flag_random_fraction
from loanlens.operators.scaling import OutlierBounds, Scaler
from loanlens.plans.conventions import (
    FICO_EDGES,
    FICO_FILL_VALUE,
    LTV_EDGES,
    LTV_KNOTS,
    SAMPLING_SEED,
)
from loanlens.runtime import get_parallelism
from loanlens.sources.output import JobOutput
from loanlens.sources.schemas import PANEL_KEY
from loanlens.sources.tables import read_panel, read_table

LOW_FICO = 650
MASKED_FRACTION = Fraction(4, 5)


def economic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the panel and derive liquidity, equity, age and vintage features."""
    features_df = build_economic_features(read_panel(spark, data_dir))
    return features_df.select(*PANEL_KEY, "default_time", *ECONOMIC_COLUMNS)


def reindex_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute house value and current loan-to-value (LTV) from the revised house price index."""
    hpi_df = read_table(spark, data_dir, "macro_periods")
    indexed_df = with_indexed_ltv(read_panel(spark, data_dir), hpi_df)
    return indexed_df.select(*PANEL_KEY, "ltv_time", "house_value", "ltv_revised")


def amortization_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's quarterly repayment schedule for its contractual and observed terms."""
    # Each loan explodes into about 100 rows, so repartition first while the shuffle is small.
    return amortize(
        read_table(spark, data_dir, "loan_terms").repartition(
            get_parallelism(spark), "id"
        )
    )


def impute_fico(
    spark: SparkSession, data_dir: str, constant: float = FICO_FILL_VALUE
) -> DataFrame:
    """Handle missing credit scores by binning and by constant, median and regression imputation."""
    panel = read_panel(spark, data_dir)
    imputer = Imputer.fit(panel, "fico_orig_time", "ltv_time", constant)
    return panel.select(
        *PANEL_KEY,
        "fico_orig_time",
        basis.left_closed_bin("fico_orig_time", FICO_EDGES).alias("fico_band"),
        *(
            imputed.alias(f"fico_{method}")
            for method, imputed in imputer.filled().items()
        ),
    )


def missing_value_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Mask 80% of low credit scores and measure the bias from each missing-value treatment.

    In practice, low scores are missing more often than high ones. Simulating this allows deletion
    and imputation to be compared against the ground truth.
    """
    df = (
        read_panel(spark, data_dir)
        .filter(all_not_null("fico_orig_time", "ltv_time"))
        .selectExpr(*PANEL_KEY, "ltv_time", "double(fico_orig_time) AS fico_true")
    )
    df = flag_random_fraction(
        df, F.col("fico_true") <= LOW_FICO, MASKED_FRACTION, seed, "blanked"
    )
    df = df.withColumn("fico_blanked", F.expr("IF(blanked, NULL, fico_true)"))
    imputed = Imputer.fit(df, "fico_blanked", "ltv_time", FICO_FILL_VALUE).filled()
    scores = JobOutput(spark, output_dir, "missing_value_study").write(
        "scores",
        df.withColumns({f"fico_{method}": value for method, value in imputed.items()}),
    )

    treatments = {"original": "fico_true", "deleted": "fico_blanked"}
    treatments |= {method: f"fico_{method}" for method in imputed}
    summary_exprs = []
    for treatment, score in treatments.items():
        error = (
            f"IF(blanked, {score} - fico_true, NULL)"
            if treatment in imputed
            else "double(NULL)"
        )
        summary_exprs.append(f"""struct(count({score}) AS n, count({error}) AS n_filled,
                       avg({score}) AS mean_fico, stddev_samp({score}) AS std_fico,
                       sqrt(avg({error} * {error})) AS rmse) AS {treatment}""")
    summary_df = scores.selectExpr(*summary_exprs).unpivot(
        [], list(treatments), "treatment", "of"
    )
    return summary_df.select("treatment", "of.*")


def treat_ltv_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Winsorise LTV at its 1st and 99th percentiles, and write a panel without the outliers."""
    panel = read_panel(spark, data_dir)
    bounds = OutlierBounds.fit(panel, "ltv_time")
    output = JobOutput(spark, output_dir, "treat_ltv_outliers")
    output.save("bounds.json", bounds)
    output.write("trimmed_panel", panel.filter(~bounds.is_outlier()))
    return panel.select(
        *PANEL_KEY,
        "ltv_time",
        bounds.winsorized().alias("ltv_winsorized"),
        bounds.is_outlier().alias("is_outlier"),
    )


def scale_features(
    spark: SparkSession, data_dir: str, last_train_period: int = LAST_TRAIN_PERIOD
) -> DataFrame:
    """Apply z-score, min-max, decimal, log and ratio scaling, fitting on training periods only."""
    panel = read_panel(spark, data_dir)
    train_df = panel.filter(TimeSplit(threshold=last_train_period).is_train())
    scaler = Scaler.fit(train_df, ["fico_orig_time", "ltv_orig_time", "ltv_time"])
    return panel.select(
        *PANEL_KEY,
        scaler.standardized("fico_orig_time").alias("z_fico"),
        scaler.standardized("ltv_orig_time").alias("z_ltv_orig"),
        scaler.min_max("ltv_time").alias("ltv_minmax"),
        F.expr("fico_orig_time / 1000 AS fico_decimal"),
        F.log("balance_time").alias("balance_log"),
        F.try_divide("balance_time", "balance_orig_time").alias("balance_ratio"),
    )


def probability_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logistic and normal CDFs to standardised credit scores, and logit and probit to LTV."""
    panel = read_panel(spark, data_dir)
    z_score = Scaler.fit(panel, ["fico_orig_time"]).standardized("fico_orig_time")
    return panel.withColumns({"z": z_score, "ratio": F.expr("ltv_time / 100")}).select(
        *PANEL_KEY,
        logistic("z").alias("fico_logistic"),
        normal_cdf("z").alias("fico_normal"),
        log_odds("ratio").alias("ltv_logit"),
        normal_quantile("ratio").alias("ltv_probit"),
    )


def ltv_basis_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand LTV into polynomial, spline and dummy terms for non-linear models."""
    terms = {
        **basis.powers("ltv_time", 3),
        **basis.relative_splines("ltv_time", LTV_KNOTS),
        **basis.absolute_splines("ltv_time", LTV_KNOTS),
        "band": basis.left_closed_bin("ltv_time", LTV_EDGES),
    }
    dummies = basis.dummies("band", len(LTV_EDGES) + 1).alias("band_dummies")
    return (
        read_panel(spark, data_dir)
        .withColumns(terms)
        .select(*PANEL_KEY, *terms, dummies)
    )
