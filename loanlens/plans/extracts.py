"""Jobs that filter or sample the panel, or join it to other tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.sqltext import all_not_null
from loanlens.operators.economics import PROPERTY_FLOOR, with_liquidity_and_equity
from loanlens.operators.history import lag_periods, get_latest_records
from loanlens.operators.joins import join_lookup, salted_join
from loanlens.operators.sampling import sample_exact_size
from loanlens.plans.conventions import SAMPLING_SEED
from loanlens.runtime import materialize
from loanlens.sources.output import JobOutput
from loanlens.sources.schemas import PANEL_KEY
from loanlens.sources.tables import read_panel, read_table

# Deduplication order: keep the latest score per loan and period, breaking ties by highest score.
SCORE_VERSION = ("recorded_at", "fit")


def prime_extract(
    spark: SparkSession, data_dir: str, min_fico: int = 800, high_ltv: float = 95.0
) -> DataFrame:
    """Extract selected columns for prime borrowers and flag high loan-to-value (LTV)."""
    return (
        read_panel(spark, data_dir)
        .filter(F.col("fico_orig_time") >= min_fico)
        .select(
            *PANEL_KEY,
            "gdp_time",
            F.col("fico_orig_time").alias("fico"),
            F.col("ltv_time").alias("ltv"),
            F.bround("ltv_time", 2).alias("ltv_rounded"),
            F.when(F.col("ltv_time") > high_ltv, 1).otherwise(0).alias("high_ltv"),
        )
    )


def watchlist_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the default, liquidity and equity history of watchlist loans.

    Rows for all other loans are written to ``unlisted_panel``.
    """
    panel = read_panel(spark, data_dir)
    watchlist_ids = materialize(
        read_table(spark, data_dir, "watchlist").select("id").distinct()
    )
    output = JobOutput(spark, output_dir, "watchlist_histories")
    output.write(
        "unlisted_panel", join_lookup(panel, watchlist_ids, ["id"], "left_anti")
    )
    histories = join_lookup(panel, watchlist_ids, ["id"], "left_semi")
    histories = with_liquidity_and_equity(histories, PROPERTY_FLOOR)
    return histories.select(*PANEL_KEY, "default_time", "cep_time", "equity_time")


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Draw a reproducible, exact-size uniform sample of panel rows for inspection."""
    columns = (
        *PANEL_KEY,
        "state_orig_time",
        "fico_orig_time",
        "ltv_time",
        "default_time",
    )
    return sample_exact_size(read_panel(spark, data_dir).select(*columns), size, seed)


def attach_lagged_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the revised macroeconomic data of the previous available period.

    Observations are dropped if their period is missing from ``macro_periods`` or is its earliest.
    """
    macro = read_table(spark, data_dir, "macro_periods")
    lagged = lag_periods(macro, "obs_time", ["hpi", "gdp", "uer", "risk_free_rate"])
    joined_df = join_lookup(read_panel(spark, data_dir), lagged, ["obs_time"])
    return joined_df.select(
        *PANEL_KEY, "default_time", *lagged.drop("obs_time").columns
    )


def attach_scores(
    spark: SparkSession, data_dir: str, model_name: str = "champion"
) -> DataFrame:
    """Inner join the panel to one model's latest probability of default (PD) scores."""
    latest_scores = current_scores(read_table(spark, data_dir, "pd_scores"), model_name)
    columns = (*PANEL_KEY, "state_orig_time", "balance_time", "default_time")
    panel = (
        read_panel(spark, data_dir).filter(all_not_null("obs_time")).select(*columns)
    )
    return salted_join(panel, latest_scores, PANEL_KEY)


def align_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest champion, challenger and rating-grade PDs into one column per model.

    Only observations scored by the champion or the challenger are kept. A single aggregation
    avoids two outer joins.
    """

    def get_latest_fit(model_name: str) -> Column:
        return F.max(
            F.when(F.col("model_name") == model_name, F.struct(*SCORE_VERSION))
        )["fit"]

    scores = read_table(spark, data_dir, "pd_scores")
    return (
        _filter_valid_scores(scores, "champion", "challenger", "rating_grades")
        .groupBy(*PANEL_KEY)
        .agg(
            get_latest_fit("champion").alias("champion_fit"),
            get_latest_fit("challenger").alias("challenger_fit"),
            get_latest_fit("rating_grades").alias("grade_fit"),
        )
        .filter("champion_fit IS NOT NULL OR challenger_fit IS NOT NULL")
    )


def current_scores(scores: DataFrame, model_name: str) -> DataFrame:
    """Return one model's latest ``fit`` for each loan and period."""
    latest_df = get_latest_records(
        _filter_valid_scores(scores, model_name), PANEL_KEY, SCORE_VERSION
    )
    return latest_df.select(*PANEL_KEY, "fit")


def _filter_valid_scores(scores: DataFrame, *model_names: str) -> DataFrame:
    return (
        scores.filter(F.col("model_name").isin(*model_names))
        .filter(all_not_null("obs_time", "fit"))
        .select("model_name", *PANEL_KEY, *SCORE_VERSION)
    )
