"""Jobs that profile the panel and summarise its risk trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import loans
from loanlens.functions.scalars import clamp
from loanlens.functions.sqltext import all_not_null
from loanlens.operators import profiling
from loanlens.operators.correlation import correlations
from loanlens.operators.economics import (
    PROPERTY_FLOOR,
    build_economic_features,
    with_liquidity_and_equity,
)
from loanlens.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from loanlens.plans.conventions import FICO_EDGES, LTV_EDGES, TARGET
from loanlens.sources.schemas import PANEL_COLUMNS
from loanlens.sources.tables import read_panel

NUMERIC_COLUMNS = tuple(
    c for c, dtype in PANEL_COLUMNS.items() if c != "id" and dtype != "string"
)

CORRELATED_FEATURES = (
    "cep_time",
    "equity_time",
    "default_time",
    "fico_orig_time",
    "interest_rate_time",
    "hpi_time",
    "gdp_time",
    "uer_time",
)

TRACKED_FEATURES = (
    "balance_time",
    "ltv_time",
    "interest_rate_time",
    "fico_orig_time",
    "ltv_orig_time",
)
TRACKED_PERCENTILES = (1, 25, 50, 75, 99)


def panel_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the panel's row count and each column's data type and completeness."""
    return profiling.profile_completeness(read_panel(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per numeric column."""
    return profiling.describe(read_panel(spark, data_dir), NUMERIC_COLUMNS)


def origination_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by origination period and default flag, with marginal and grand totals."""
    counts = profiling.crosstab(read_panel(spark, data_dir), "orig_time", TARGET)
    return counts.toDF("orig_label", "default_label", "n")


def period_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and mean credit score, equity and liquidity per period."""
    return (
        build_economic_features(read_panel(spark, data_dir))
        .groupBy("obs_time")
        .agg(
            F.count("*").alias("n"),
            F.avg(TARGET).alias("default_rate"),
            F.avg("fico_orig_time").alias("mean_fico"),
            F.avg("equity_time").alias("mean_equity"),
            F.avg("cep_time").alias("mean_cep"),
        )
    )


def default_rate_by_time_vintage_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by calendar period, by vintage and by age since origination."""
    dimensions = {
        "time": F.col("obs_time"),
        "vintage": loans.vintage("orig_time"),
        "age": clamp(F.expr("obs_time - orig_time"), high=loans.MAX_AGE),
    }
    return profiling.rates_by_dimension(read_panel(spark, data_dir), TARGET, dimensions)


def liquidity_equity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact liquidity quartiles and the mean, p25 and p75 of equity per period."""
    panel = read_panel(spark, data_dir).filter(all_not_null("obs_time"))
    features_df = with_liquidity_and_equity(panel, PROPERTY_FLOOR)
    probabilities = dict.fromkeys(["cep_time", "equity_time"], QUARTILES)
    quartiles = (
        exact_quantiles(features_df, probabilities, ["obs_time"])
        .groupBy("obs_time")
        .pivot("feature", list(probabilities))
        .agg(F.first("quantiles"))
    )
    means = features_df.groupBy("obs_time").agg(
        F.avg("equity_time").alias("equity_mean")
    )
    return means.join(quartiles, "obs_time", "left").selectExpr(
        "obs_time",
        *("cep_time[0] AS cep_p25", "cep_time[1] AS cep_p50", "cep_time[2] AS cep_p75"),
        *(
            "equity_time[0] AS equity_p25",
            "equity_mean",
            "equity_time[2] AS equity_p75",
        ),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among default and its main risk factors, using pairwise deletion."""
    features_df = with_liquidity_and_equity(read_panel(spark, data_dir), PROPERTY_FLOOR)
    return correlations(features_df, CORRELATED_FEATURES)


def band_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for fixed bins of LTV and of credit score."""
    edges = {"ltv_time": LTV_EDGES, "fico_orig_time": FICO_EDGES}
    return profiling.profile_bands(read_panel(spark, data_dir), TARGET, edges)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier bounds per period, with at most 0.1% relative rank error."""
    probabilities = dict.fromkeys(
        TRACKED_FEATURES, [pct / 100 for pct in TRACKED_PERCENTILES]
    )
    estimates = F.map_from_arrays(F.lit(list(TRACKED_PERCENTILES)), "quantiles")
    return (
        approximate_quantiles(read_panel(spark, data_dir), probabilities, ["obs_time"])
        .select("*", F.explode(estimates).alias("pct", "estimate"))
        .select("feature", "obs_time", "pct", "n", "estimate")
    )
