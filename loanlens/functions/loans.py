"""Loan calculations. Null inputs and division by zero return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.scalars import ColumnOrName, as_column, clamp

PERIODS_PER_YEAR = 4
MAX_AGE = 40
VINTAGE_RANGE = (0, 30)


def periodic_rate(
    annual_percent: ColumnOrName, periods_per_year: int = PERIODS_PER_YEAR
) -> Column:
    """Convert an annual interest rate in percent to a decimal rate per period."""
    return as_column(annual_percent) / (100 * periods_per_year)


def annuity(principal: ColumnOrName, rate: ColumnOrName, term: ColumnOrName) -> Column:
    """Return the level payment amortizing ``principal`` in ``term`` periods at periodic ``rate``."""
    rate = as_column(rate)
    return F.try_divide(
        rate * as_column(principal), 1 - F.pow(1 + rate, -as_column(term))
    )


def scheduled_balance(
    principal: ColumnOrName,
    rate: ColumnOrName,
    payment: ColumnOrName,
    elapsed: ColumnOrName,
) -> Column:
    """Return the outstanding balance after ``elapsed`` level payments."""
    rate = as_column(rate)
    growth = F.pow(1 + rate, elapsed)
    return as_column(principal) * growth - F.try_divide(
        as_column(payment) * (growth - 1), rate
    )


def remaining_share(
    rate: ColumnOrName, term: ColumnOrName, elapsed: ColumnOrName
) -> Column:
    """Return the fraction of a balance outstanding after level payments; linear if rate <= 0."""
    rate = as_column(rate)
    term = as_column(term)
    elapsed = as_column(elapsed)
    continuous_rate = F.log1p(rate)
    compounded = F.try_divide(
        F.expm1((elapsed - term) * continuous_rate), F.expm1(-term * continuous_rate)
    )
    return F.when(rate > 0, compounded).when(rate <= 0, 1 - F.try_divide(elapsed, term))


def property_value(balance: ColumnOrName, ltv_percent: ColumnOrName) -> Column:
    """Return the property value implied by a balance and its loan-to-value ratio."""
    return F.try_divide(balance, as_column(ltv_percent) / 100)


def equity(ltv_percent: ColumnOrName) -> Column:
    """Return borrower equity as a fraction of property value; negative when LTV exceeds 100%."""
    return 1 - as_column(ltv_percent) / 100


def vintage(origination_period: ColumnOrName) -> Column:
    """Return the origination cohort, pooling the sparse early and late cohorts."""
    return clamp(origination_period, *VINTAGE_RANGE)
