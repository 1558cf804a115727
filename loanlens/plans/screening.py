"""Jobs that screen candidate features as predictors of default."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.sqltext import all_not_null
from loanlens.operators.correlation import correlations
from loanlens.operators.selection import compare_class_means, select_k_best
from loanlens.operators.woe import WoeEncoder
from loanlens.plans.conventions import CANDIDATE_BINS, CANDIDATES, TARGET
from loanlens.runtime import run_concurrently
from loanlens.sources.output import JobOutput
from loanlens.sources.schemas import PANEL_KEY
from loanlens.sources.tables import read_panel

CONTINUOUS_FEATURES = (
    "ltv_time",
    "balance_time",
    "interest_rate_time",
    "fico_orig_time",
)


def woe_table(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET,
    bins: Mapping[str, int | None] = CANDIDATE_BINS,
) -> DataFrame:
    """Bin the candidate features and compute each bin's weight of evidence (WoE) and IV term."""
    bin_stats = WoeEncoder.fit(read_panel(spark, data_dir), target, bins).table(spark)
    return bin_stats.select(
        "feature", "bin", "defaults", "non_defaults", "woe", "iv_term"
    )


def woe_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
    bins: Mapping[str, int | None] = CANDIDATE_BINS,
) -> DataFrame:
    """WoE-encode rows with non-null target and features, and write them with the lookup tables.

    ``bins`` maps each feature to its number of bins, or to ``None`` if it is categorical.
    """
    panel = read_panel(spark, data_dir)
    encoder = WoeEncoder.fit(panel, target, bins)
    encoded = encoder.transform(panel.filter(all_not_null(target, *bins)))
    encoded = encoded.select(*PANEL_KEY, target, *(f"{name}_woe" for name in bins))
    output = JobOutput(spark, output_dir, "woe_encode")
    output.save("encoder.json", encoder)
    saved_panel, *_ = run_concurrently(
        spark,
        lambda: output.write("encoded_panel", encoded),
        lambda: output.write("bins", encoder.table(spark)),
        lambda: output.write("information_values", encoder.information_values(spark)),
    )
    return saved_panel


def information_value_ranking(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET,
    bins: Mapping[str, int | None] = CANDIDATE_BINS,
) -> DataFrame:
    """Rank the candidate features by information value and label their predictive strength."""
    return WoeEncoder.fit(read_panel(spark, data_dir), target, bins).information_values(
        spark
    )


def woe_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of finite WoE values to find redundant continuous features."""
    panel = read_panel(spark, data_dir)
    continuous_bins = {
        name: num_bins for name, num_bins in CANDIDATE_BINS.items() if num_bins
    }
    encoder = WoeEncoder.fit(panel, TARGET, continuous_bins)
    encoded = encoder.transform(panel.filter(all_not_null(TARGET, *CANDIDATES)))
    woe_values = encoded.selectExpr(
        *(f"{name}_woe AS {name}" for name in continuous_bins)
    )
    return correlations(woe_values, list(continuous_bins))


def approx_woe_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Build WoE tables from approximate quantile bins (deciles by default) and exact counts."""
    panel = read_panel(spark, data_dir)
    return (
        WoeEncoder.fit_approximate(
            panel, TARGET, dict.fromkeys(CONTINUOUS_FEATURES, bins)
        )
        .table(spark, include_empty=True)
        .selectExpr(
            "feature",
            "bin",
            "sum(defaults + non_defaults) OVER (PARTITION BY feature) AS n",
            *("upper_edge", "defaults", "non_defaults"),
            "IF(defaults > 0 AND non_defaults > 0, woe, NULL) AS woe",
        )
    )


def means_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate features by a t-test of their means for defaults versus non-defaults."""
    return compare_class_means(read_panel(spark, data_dir), TARGET, CANDIDATES).select(
        "feature",
        "n",
        "mean_non_default",
        "mean_default",
        "t_stat",
        "p_value",
        "t_rank",
    )


def select_best_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Select the top ``k`` features by F statistic and write a panel with only those features."""
    panel = read_panel(spark, data_dir).filter(all_not_null(TARGET, *CANDIDATES))
    f_tests = select_k_best(panel, TARGET, CANDIDATES, k)
    selected = {row.feature for row in f_tests.filter("selected").collect()}
    reduced = panel.select(
        *PANEL_KEY, TARGET, *(name for name in CANDIDATES if name in selected)
    )
    JobOutput(spark, output_dir, "select_best_features").write("reduced_panel", reduced)
    return f_tests
