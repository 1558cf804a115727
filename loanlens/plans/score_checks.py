"""Jobs that validate predictions from external PD and LGD models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.runtime import materialize, run_concurrently
from loanlens.sources.output import JobOutput
from loanlens.sources.schemas import PANEL_KEY
from loanlens.sources.tables import read_table
from loanlens.validation import calibration, discrimination, report, select_valid_scores

MODEL_KEY = ("model_name",)
THRESHOLDS = (0.0, 0.05, 0.2, 0.4, 0.6, 0.8, 1.0)


def validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_column: str = "fit",
    outcome_column: str = "outcome",
    time_column: str = "obs_time",
) -> DataFrame:
    """Write a validation report with ten metrics and three chart tables for each PD model."""
    # Use the file's schema, since the requested columns may not be in the declared schema.
    raw_scores = spark.read.parquet(f"{data_dir}/pd_scores.parquet")
    scores = select_valid_scores(raw_scores, MODEL_KEY, fit_column, outcome_column)
    output = JobOutput(spark, output_dir, "validation_report")
    return report.write_report(output, scores, MODEL_KEY, time_column, decimals=4)


def lgd_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a validation report for each LGD model, splitting losses into classes at the mean."""
    scores = select_valid_scores(read_table(spark, data_dir, "lgd_scores"), MODEL_KEY)
    output = JobOutput(spark, output_dir, "lgd_validation_report")
    return report.write_report(output, scores, MODEL_KEY, continuous=True, decimals=4)


def confusion_by_threshold(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute each PD model's confusion matrix and error rates at the given thresholds."""
    return discrimination.confusion_matrices(
        _load_pd_scores(spark, data_dir), thresholds, MODEL_KEY
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Compute each PD model's precision, recall and F1, per class and averaged."""
    return discrimination.class_scores(
        _load_pd_scores(spark, data_dir), threshold, MODEL_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each PD model's full ROC curve, with a point for every distinct score."""
    return discrimination.roc_points(_load_pd_scores(spark, data_dir), MODEL_KEY)


def portfolio_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute AUC and Brier score by model and portfolio, and write the ROC curves."""
    group_cols = [*MODEL_KEY, "portfolio"]
    scores = _load_pd_scores(spark, data_dir, group_cols)
    output = JobOutput(spark, output_dir, "portfolio_auc")
    metrics, _ = run_concurrently(
        spark,
        lambda: report.ranking_metrics(scores, group_cols),
        lambda: output.write(
            "roc_points", discrimination.roc_points(scores, group_cols)
        ),
    )
    return metrics.selectExpr(
        *group_cols,
        "n",
        "defaults",
        "mean_outcome AS default_rate",
        "auc",
        "brier_score",
    )


def approx_auc_by_period(
    spark: SparkSession, data_dir: str, error: float = 0.005
) -> DataFrame:
    """Approximate each PD model's AUC per period, to within ``error`` of the exact value."""
    by = [*MODEL_KEY, "obs_time"]
    return discrimination.approximate_auc(
        _load_pd_scores(spark, data_dir, by), by, error
    )


def binomial_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    confidence: float = 0.99,
) -> DataFrame:
    """Test per model and period whether the default rate significantly exceeds the mean PD.

    Also writes the prior and posterior densities for each Jeffreys test.
    """
    by = [*MODEL_KEY, "obs_time"]
    results = materialize(
        calibration.binomial_tests(_load_pd_scores(spark, data_dir, by), by, confidence)
    )
    output = JobOutput(spark, output_dir, "binomial_backtest")
    output.write("densities", calibration.jeffreys_densities(results, by))
    return results


def default_count_distribution(
    spark: SparkSession, data_dir: str, model_name: str = "rating_grades"
) -> DataFrame:
    """Compute the exact distribution of default counts per rating grade and period."""
    grade_counts = (
        read_table(spark, data_dir, "pd_scores")
        .filter(F.col("model_name") == model_name)
        .filter("obs_time IS NOT NULL AND fit BETWEEN 0 AND 1")
        .groupBy("obs_time", F.col("fit").alias("grade_pd"))
        .agg(F.count("*").alias("n"))
    )
    distribution = calibration.default_count_table(grade_counts, "n", "grade_pd")
    return distribution.select(
        "obs_time", "grade_pd", "default_count", "n", "cdf", "upper_tail"
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by decile and by equal-width bin."""
    scores = _load_pd_scores(spark, data_dir)
    quantile_bins = calibration.quantile_calibration(scores, MODEL_KEY)
    uniform_bins = calibration.uniform_calibration(scores, MODEL_KEY)
    return (
        quantile_bins.withColumn("strategy", F.lit("quantile"))
        .unionByName(uniform_bins.withColumn("strategy", F.lit("uniform")))
        .select(*MODEL_KEY, "strategy", "bin", "n", "mean_fit", "mean_outcome")
    )


def hosmer_lemeshow(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Run the Hosmer-Lemeshow calibration test on quantile bins of each PD model's scores."""
    return calibration.hosmer_lemeshow_test(
        _load_pd_scores(spark, data_dir), MODEL_KEY, bins
    )


def real_fit_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean prediction and mean outcome per period for each PD and LGD model."""
    pd_scores, lgd_scores = (
        select_valid_scores(read_table(spark, data_dir, f"{risk_type}_scores")).select(
            F.lit(risk_type).alias("risk_type"),
            *MODEL_KEY,
            "obs_time",
            "fit",
            "outcome",
        )
        for risk_type in ("pd", "lgd")
    )
    return calibration.real_fit(
        pd_scores.unionByName(lgd_scores), ["risk_type", *MODEL_KEY, "obs_time"]
    )


def fit_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a density histogram of each PD model's scores using equal-width bins."""
    return calibration.fit_density(
        read_table(spark, data_dir, "pd_scores"), MODEL_KEY, bins
    )


def information_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information content, entropy and cross-entropy of each PD model's predictions."""
    return report.information_summary(_load_pd_scores(spark, data_dir), MODEL_KEY)


def recalibrate_scores(
    spark: SparkSession, data_dir: str, target_rate: float = 0.05
) -> DataFrame:
    """Recalibrate each model's probabilities from its observed default rate to ``target_rate``."""
    recalibrated = calibration.recalibrate(
        read_table(spark, data_dir, "pd_scores"), target_rate, MODEL_KEY
    )
    return recalibrated.select(*PANEL_KEY, *MODEL_KEY, "fit", "fit_target")


def _load_pd_scores(
    spark: SparkSession, data_dir: str, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    return select_valid_scores(read_table(spark, data_dir, "pd_scores"), by)
