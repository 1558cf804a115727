"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from loanlens.plans.conventions_sql import Z_99

RATES_BY_PERIOD_AND_STATE = """
    SELECT obs_time, state_orig_time, count(*) AS n, sum(default_time)::BIGINT AS defaults,
           avg(default_time) AS default_rate, coalesce(sum(balance_time), 0) AS balance
    FROM (SELECT DISTINCT * FROM loan_panel)
    WHERE obs_time + default_time IS NOT NULL AND state_orig_time IS NOT NULL
    GROUP BY ALL
"""

CALIBRATION_BY_PERIOD = f"""
    SELECT *, if(mean_fit BETWEEN 0 AND 1,
                 defaults > n * mean_fit + {Z_99} * sqrt(n * mean_fit * (1 - mean_fit)),
                 NULL) AS breach
    FROM (SELECT model_name, obs_time, count(*) AS n, sum(outcome)::BIGINT AS defaults,
                 avg(fit) AS mean_fit, avg(pow(fit - outcome, 2)) AS brier_score
          FROM (FROM pd_scores WHERE obs_time + fit + outcome IS NOT NULL
                QUALIFY row_number() OVER (
                    PARTITION BY model_name, id, obs_time
                    ORDER BY recorded_at DESC, fit DESC, outcome DESC) = 1)
          GROUP BY ALL)
"""
