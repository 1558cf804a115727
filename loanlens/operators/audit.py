"""Data quality checks on each loan's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.runtime import checkpoint

ACTIVE, DEFAULTED, PAID_OFF, MATURED = range(4)

# SQL predicates that flag invalid rows. A comparison with null is never true.
AUDIT_RULES = {
    "after_exit": "obs_time > exit_period",
    "bad_status": """default_time = 1 AND payoff_time = 1
                     OR status_time != default_time + 2 * payoff_time""",
    "bad_dates": """obs_time < orig_time OR obs_time < first_time
                    OR obs_time > mat_time OR obs_time > res_time""",
}


def audit_histories(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return rows with failure ``reasons`` and a loan-level ``passed`` flag, plus a loan summary.

    ``panel`` has one row per loan and period, which bounds the size of each window partition. A
    loan exits at its first default or payoff. Missing periods are counted but do not fail a loan.
    """
    first_exit = "min(IF(default_time = 1 OR payoff_time = 1, obs_time, NULL))"
    reasons = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in AUDIT_RULES.items()
    )
    audited_df = checkpoint(
        panel.selectExpr("*", f"{first_exit} OVER (PARTITION BY id) AS exit_period")
        .selectExpr("*", f"array_compact(array({reasons})) AS reasons")
        .selectExpr("*", "every(size(reasons) = 0) OVER (PARTITION BY id) AS passed")
    )
    summary_exprs = (
        "min(obs_time) AS first_period",
        "max(obs_time) AS last_period",
        "max(obs_time) - min(obs_time) + 1 - count(*) AS missing_periods",
        "min(exit_period) AS exit_period",
        f"""CASE WHEN any(obs_time = exit_period AND default_time = 1) THEN {DEFAULTED}
                 WHEN min(exit_period) IS NOT NULL THEN {PAID_OFF}
                 WHEN max(obs_time) + 1 >= max_by(mat_time, obs_time) THEN {MATURED}
                 ELSE {ACTIVE} END AS outcome""",
        *(
            f"count_if(array_contains(reasons, '{name}')) AS {name}"
            for name in AUDIT_RULES
        ),
        "every(passed) AS passed",
    )
    return audited_df.drop("exit_period"), audited_df.groupBy("id").agg(
        *map(F.expr, summary_exprs)
    )
