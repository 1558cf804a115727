"""Statistical distribution functions that are not built into Spark SQL.

The normal distribution functions run on entire tables, so they use rational approximations that
support Spark code generation. Tail probabilities for p-values are only needed once per group,
so they call the Apache Commons Math library bundled with Spark.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.scalars import ColumnOrName, as_column
from loanlens.functions.sqltext import number, double_array_literal, quote

NEGLIGIBLE_PROBABILITY = 1e-9

# Hart (1968): P(Z > x) = exp(-x^2 / 2) * numerator(x) / denominator(x). Highest power first.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

# Wichura (1988), algorithm AS 241: normal quantile coefficients for the central region, the near
# tail and the far tail. Highest power first.
_QUANTILE_NUMERATORS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
)
_QUANTILE_DENOMINATORS = (
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)

# Above this many degrees of freedom, a corrected normal approximation gives a more accurate t tail.
_LARGE_DOF = 1e6


def _horner_sql(x: str, coefficients: Iterable[str]) -> str:
    return reduce(
        lambda acc, coefficient: f"({acc} * {x} + {coefficient})", coefficients
    )


def _normal_tail_sql(x: str) -> str:
    """Build the SQL expression for P(Z > |x|)."""
    abs_x = f"IF(abs({x}) > 40, 40D, abs({x}))"
    numerator = _horner_sql(abs_x, map(number, TAIL_NUMERATOR))
    denominator = _horner_sql(abs_x, map(number, TAIL_DENOMINATOR))
    return f"(exp(-0.5D * {abs_x} * {abs_x}) * {numerator} / {denominator})"


def normal_cdf(col_name: str) -> Column:
    """Return the standard normal CDF of a column."""
    x = quote(col_name)
    return F.expr(f"int({x} > 0) + IF({x} > 0, -1, 1) * {_normal_tail_sql(x)}")


def normal_quantile(col_name: str) -> Column:
    """Return the standard normal quantile of a column, or null unless 0 < p < 1."""
    p = f"IF({quote(col_name)} > 0 AND {quote(col_name)} < 1, double({quote(col_name)}), NULL)"
    offset = f"({p} - 0.5D)"
    tail_arg = f"sqrt(-ln(least({p}, 1 - {p})))"
    region = f"IF(abs({offset}) <= 0.425D, 0, IF({tail_arg} <= 5, 1, 2))"
    x = f"""(CASE {region} WHEN 0 THEN 0.180625D - {offset} * {offset}
                           WHEN 1 THEN {tail_arg} - 1.6D ELSE {tail_arg} - 5 END)"""
    numerator, denominator = (
        _horner_sql(
            x,
            (
                f"{double_array_literal(by_region)}[{region}]"
                for by_region in zip(*table)
            ),
        )
        for table in (_QUANTILE_NUMERATORS, _QUANTILE_DENOMINATORS)
    )
    return F.expr(
        f"IF({region} = 0, {offset}, signum({offset})) * try_divide({numerator}, {denominator})"
    )


def _call_commons_math(class_name: str, method: str, *args: ColumnOrName) -> Column:
    """Call a Commons Math special function. Null or invalid arguments return null."""
    values = [
        F.coalesce(as_column(a).cast("double"), F.lit(float("nan"))) for a in args
    ]
    result = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"), F.lit(method), *values
    )
    return F.nanvl(result.cast("double"), F.lit(None).cast("double"))


def beta_cdf(x: ColumnOrName, a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Beta(a, b) CDF, or null for ``x`` outside [0, 1]."""
    return _call_commons_math("Beta", "regularizedBeta", x, a, b)


def beta_density(x: ColumnOrName, a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Beta(a, b) PDF. It is infinite at an endpoint whose shape parameter is below 1."""
    x, a, b = as_column(x), as_column(a), as_column(b)
    endpoint_shape = F.when(x == 0, a).otherwise(b)
    other_shape = F.when(x == 0, b).otherwise(a)
    endpoint_pdf = (
        F.when(endpoint_shape < 1, float("inf"))
        .when(endpoint_shape == 1, other_shape)
        .otherwise(0.0)
    )
    interior_pdf = F.exp(
        (a - 1) * F.log(x)
        + (b - 1) * F.log1p(-x)
        - _call_commons_math("Beta", "logBeta", a, b)
    )
    return F.when(x.isin(0, 1), endpoint_pdf).otherwise(interior_pdf)


def binomial_upper_tail(
    count: ColumnOrName, n: ColumnOrName, p: ColumnOrName
) -> Column:
    """Return the exact P(X >= count) for X ~ Binomial(n, p), with ``count`` from 0 to ``n``."""
    count = as_column(count)
    return F.when(count == 0, 1.0).otherwise(
        beta_cdf(p, count, as_column(n) - count + 1)
    )


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper tail probability, or null for zero degrees of freedom."""
    return _call_commons_math(
        "Gamma", "regularizedGammaQ", as_column(dof) / 2, as_column(statistic) / 2
    )


def t_two_sided_p_value(statistic_col: str, dof_col: str) -> Column:
    """Return the two-sided p-value for a t statistic and its degrees of freedom."""
    t = quote(statistic_col)
    v = f"double({quote(dof_col)})"
    normal_tail = _normal_tail_sql(f"sqrt(({v} - 0.5D) * log1p({t} * {t} / {v}))")
    exact_p = beta_cdf(
        F.expr(f"try_divide({v}, {v} + {t} * {t})"), F.expr(f"{v} / 2"), F.lit(0.5)
    )
    return F.when(F.col(dof_col) > _LARGE_DOF, F.expr(f"2 * {normal_tail}")).otherwise(
        exact_p
    )


def zero_if_negligible(probability: ColumnOrName) -> Column:
    """Replace probabilities below 1e-9 with 0, since their digits are not meaningful."""
    probability = as_column(probability)
    return F.when(probability < NEGLIGIBLE_PROBABILITY, 0.0).otherwise(probability)
