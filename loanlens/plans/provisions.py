"""Jobs that compute provisions and capital from PD and LGD estimates."""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.distributions import normal_cdf, normal_quantile
from loanlens.functions.loans import PERIODS_PER_YEAR, periodic_rate, remaining_share
from loanlens.functions.sqltext import number, all_not_null
from loanlens.models.multinomial import fit_multinomial
from loanlens.operators.audit import ACTIVE, DEFAULTED, PAID_OFF
from loanlens.operators.history import LATEST_PERIOD
from loanlens.plans.extracts import current_scores
from loanlens.plans.loss_models import correct_resolution_bias
from loanlens.runtime import checkpoint, get_parallelism, run_concurrently
from loanlens.sources.output import JobOutput
from loanlens.sources.schemas import PANEL_KEY
from loanlens.sources.tables import read_panel, read_table

EXIT_FEATURES = ("fico_orig_time", "ltv_time", "interest_rate_time")


def lifetime_expected_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: int = LATEST_PERIOD,
) -> DataFrame:
    """Compute the one-year and lifetime expected loss for each active loan.

    A multinomial logit estimates each loan's default and payoff probabilities, which are held
    constant while its balance amortises. The ``run_off`` table contains the portfolio's expected
    defaults, payoffs and loss for each future period.
    """
    panel = read_panel(spark, data_dir)
    model, lgd = run_concurrently(
        spark,
        lambda: fit_multinomial(panel, "status_time", 3, EXIT_FEATURES),
        lambda: _mean_lgd(correct_resolution_bias(spark, data_dir, period)),
    )
    active_loans = checkpoint(
        panel.filter(
            f"obs_time = {period} AND status_time = {ACTIVE} AND mat_time > {period}"
        )
        .filter(all_not_null("balance_time", *EXIT_FEATURES))
        .select("id", "mat_time", "balance_time", *EXIT_FEATURES)
        .distinct()
        .repartition(get_parallelism(spark), "id")
        .withColumns(
            {
                "periods_left": F.col("mat_time") - period,
                "pd": model.probability(DEFAULTED),
                "payoff_prob": model.probability(PAID_OFF),
                "lgd": F.expr(number(lgd)),
            }
        )
    )
    balance_factor = remaining_share(
        periodic_rate("interest_rate_time"), "periods_left", "elapsed"
    )
    projections = (
        active_loans.selectExpr(
            "*", "explode(sequence(0, periods_left - 1)) AS elapsed"
        )
        .withColumn("alive", F.expr("pow(1 - pd - payoff_prob, elapsed)"))
        .withColumn("loss", F.expr("alive * pd * lgd * balance_time") * balance_factor)
    )
    losses = projections.groupBy("id", "periods_left", "pd", "payoff_prob", "lgd").agg(
        F.expr(
            f"sum(loss) FILTER (WHERE elapsed < {PERIODS_PER_YEAR}) AS loss_one_year"
        ),
        F.expr("sum(loss) AS loss_lifetime"),
    )
    run_off = projections.groupBy(F.expr("elapsed + 1 AS periods_ahead")).agg(
        F.expr("sum(alive * pd) AS expected_defaults"),
        F.expr("sum(alive * payoff_prob) AS expected_payoffs"),
        F.expr("sum(loss) AS expected_loss"),
    )
    output = JobOutput(spark, output_dir, "lifetime_expected_loss")
    output.save("model.json", model)
    saved_losses, _ = run_concurrently(
        spark,
        lambda: output.write("losses", losses),
        lambda: output.write("run_off", run_off),
    )
    return saved_losses


def capital_versus_losses(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "champion",
    correlation: float = 0.15,
    confidence: float = 0.999,
) -> DataFrame:
    """Backtest whether each period's expected loss plus capital covered the next year's losses.

    Capital uses the Basel one-factor formula. ``correlation`` and ``confidence`` default to the
    Basel values for mortgages.
    """
    defaults = checkpoint(
        correct_resolution_bias(spark, data_dir).select(*PANEL_KEY, "lgd_time")
    )
    lgd = number(_mean_lgd(defaults))
    panel = read_panel(spark, data_dir).select(
        *PANEL_KEY, "balance_time", "default_time"
    )
    trailing_periods = F.sequence(
        F.col("obs_time") - (PERIODS_PER_YEAR - 1), F.col("obs_time")
    )
    realised_losses = (
        panel.filter("default_time = 1")
        .distinct()
        .join(defaults.distinct(), list(PANEL_KEY))
        .withColumn("obs_time", F.explode(trailing_periods))
        .groupBy(*PANEL_KEY)
        .agg(
            F.expr("count(*) AS defaults"),
            F.expr("sum(balance_time * lgd_time) AS loss"),
        )
    )
    scores = current_scores(read_table(spark, data_dir, "pd_scores"), model_name)
    shock = math.sqrt(correlation) * NormalDist().inv_cdf(confidence)
    return (
        panel.filter("balance_time > 0")
        .groupBy(*PANEL_KEY)
        .agg(F.max("balance_time").alias("balance"))
        .join(scores.filter("fit BETWEEN 0 AND 1"), list(PANEL_KEY))
        .join(realised_losses, list(PANEL_KEY), "left")
        .withColumn(
            "p", F.expr(f"IF(fit = 1, 1, -expm1({PERIODS_PER_YEAR} * log1p(-fit)))")
        )
        .withColumn("z", (normal_quantile("p") + shock) / math.sqrt(1 - correlation))
        .withColumn("stressed", F.coalesce(normal_cdf("z"), "p"))
        .groupBy("obs_time")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("sum(balance) AS exposure"),
            F.expr(f"{lgd} * sum(balance * p) AS expected_loss"),
            F.expr(f"{lgd} * sum(balance * (stressed - p)) AS capital"),
            F.expr("zeroifnull(sum(defaults)) AS defaults"),
            F.expr("zeroifnull(sum(loss)) AS realised_loss"),
        )
        .withColumn("covered", F.expr("realised_loss <= expected_loss + capital"))
    )


def _mean_lgd(defaults: DataFrame) -> float | None:
    return defaults.agg(F.avg("lgd_time")).first()[0]
