"""Liquidity, equity, cohort and repayment features of the loan panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import loans
from loanlens.functions.scalars import clamp
from loanlens.functions.sqltext import all_not_null
from loanlens.operators.joins import join_lookup

# Descriptive studies floor the property value so that low-value houses do not dominate liquidity.
PROPERTY_FLOOR = 100_000.0

ECONOMIC_COLUMNS = (
    "annuity",
    "balance_scheduled_time",
    "property_orig_time",
    "cep_time",
    "equity_time",
    "age",
    "age_1",
    "age_1f",
    "age2",
    "vintage",
    "vintage2",
)

# Matches rows where liquidity has no null input and no zero divisor. Filtering on the input
# columns allows predicate pushdown and avoids evaluating every power twice.
_LIQUIDITY_IS_DEFINED = f"""
    balance_time IS NOT NULL AND balance_orig_time != 0 AND ltv_orig_time != 0
    AND mat_time != orig_time AND 1 + interest_rate_time / {100 * loans.PERIODS_PER_YEAR}
        NOT IN (1, IF((mat_time - orig_time) % 2 = 0, -1, 1))
"""


def with_liquidity_and_equity(
    panel: DataFrame, property_floor: float | None = None
) -> DataFrame:
    """Add ``cep_time``, ``equity_time`` and the intermediate columns they are derived from.

    ``cep_time``, the cumulative excess payment, is how far the borrower is ahead of a
    level-payment schedule at the current rate, as a share of the house value at origination.
    """
    rate = loans.periodic_rate("interest_rate_time")
    orig_value = loans.property_value("balance_orig_time", "ltv_orig_time")
    payment = loans.annuity("balance_orig_time", rate, F.expr("mat_time - orig_time"))
    elapsed = F.expr("obs_time - orig_time")
    return (
        panel.withColumns(
            {
                "annuity": payment,
                "property_orig_time": clamp(orig_value, low=property_floor),
                "equity_time": loans.equity("ltv_time"),
            }
        )
        .withColumn(
            "balance_scheduled_time",
            loans.scheduled_balance("balance_orig_time", rate, "annuity", elapsed),
        )
        .withColumn(
            "cep_time",
            F.expr(
                "try_divide(balance_scheduled_time - balance_time, property_orig_time)"
            ),
        )
    )


def build_economic_features(panel: DataFrame) -> DataFrame:
    """Filter the panel to rows that are valid for modelling and add :data:`ECONOMIC_COLUMNS`.

    ``age`` counts periods since first observation, starting at 1. ``age_1`` is the age one period
    earlier, and ``age_1f`` is ``age_1`` floored at 1.
    """
    valid_df = panel.filter(
        all_not_null("obs_time", "default_time", "ltv_time", "fico_orig_time")
    )
    elapsed = F.expr("obs_time - first_time")
    age = clamp(elapsed + 1, high=loans.MAX_AGE)
    vintage = loans.vintage("orig_time")
    return with_liquidity_and_equity(
        valid_df.filter(_LIQUIDITY_IS_DEFINED)
    ).withColumns(
        {
            "age": age,
            "age_1": age - 1,
            "age_1f": clamp(age - 1, low=1),
            "age2": age * age,
            "vintage": vintage,
            "vintage2": vintage * vintage,
        }
    )


def amortize(loan_terms: DataFrame) -> DataFrame:
    """Return payment and balance under two schedules for each loan and period before maturity.

    The first repays by the contractual maturity and the second by ``mat_time_observed``. Payments
    are computed once per loan, before the loan is exploded into one row per period.
    """
    rate = F.col("rate")

    def compute_payment(maturity_col: str):
        term = F.expr(f"{maturity_col} - orig_time")
        return F.when(term > 0, loans.annuity("balance_orig_time", rate, term))

    def compute_balance(payment_col: str, maturity_col: str):
        elapsed = F.expr("obs_time - orig_time")
        scheduled_balance = loans.scheduled_balance(
            "balance_orig_time", rate, payment_col, elapsed
        )
        outstanding_balance = F.when(
            F.col("obs_time") < F.col(maturity_col), scheduled_balance
        )
        return F.when(
            F.col(payment_col).isNotNull(), F.greatest(outstanding_balance, F.lit(0.0))
        )

    return (
        loan_terms.filter("mat_time > orig_time")
        .withColumn("rate", loans.periodic_rate("interest_rate_time"))
        .withColumns(
            {
                "annuity": compute_payment("mat_time"),
                "annuity_observed": compute_payment("mat_time_observed"),
            }
        )
        .withColumn("obs_time", F.expr("explode(sequence(orig_time, mat_time - 1))"))
        .select(
            "id",
            "obs_time",
            "annuity",
            compute_balance("annuity", "mat_time").alias("balance_scheduled"),
            "annuity_observed",
            compute_balance("annuity_observed", "mat_time_observed").alias(
                "balance_observed"
            ),
        )
    )


def with_indexed_ltv(panel: DataFrame, price_index: DataFrame) -> DataFrame:
    """Add ``house_value`` and ``ltv_revised`` from a price index with ``obs_time`` and ``hpi``."""
    hpi_df = price_index.select("obs_time", "hpi")
    joined_df = join_lookup(
        panel, hpi_df.toDF("obs_time", "_now"), ["obs_time"], "left"
    )
    joined_df = join_lookup(
        joined_df, hpi_df.toDF("orig_time", "_then"), ["orig_time"], "left"
    )
    orig_value = loans.property_value("balance_orig_time", "ltv_orig_time")
    return (
        joined_df.withColumn(
            "house_value", F.try_divide(orig_value * F.col("_now"), "_then")
        )
        .withColumn(
            "ltv_revised", F.expr("try_divide(100 * balance_time, house_value)")
        )
        .drop("_now", "_then")
    )
