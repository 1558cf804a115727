"""DuckDB reference queries for the LGD preparation jobs."""

from loanlens.plans.conventions_sql import ECONOMIC_ROWS

LOSS_BY_WORKOUT_LENGTH = """
    SELECT *, (sum(n) OVER longer)::BIGINT AS tail_n, sum(lgd_sum) OVER longer AS tail_sum,
           sum(lgd_sum) OVER longer / nullif(sum(n) OVER longer, 0) AS tail_mean
    FROM (SELECT least(res_time - obs_time, 20) AS workout_length, count(lgd_time) AS n,
                 coalesce(sum(lgd_time), 0) AS lgd_sum
          FROM loan_panel WHERE default_time = 1 AND res_time - obs_time IS NOT NULL
          GROUP BY 1)
    WINDOW longer AS (ORDER BY workout_length DESC)
"""

_CORRECTED_LOSS = """
    if(d.res_time IS NOT NULL, d.lgd_time,
       (SELECT avg(donor.lgd_time) FROM defaulted donor
        WHERE donor.res_time IS NOT NULL
          AND least(donor.res_time - donor.obs_time, 20) >= least(61 - d.obs_time, 20)))
"""

CORRECTED_LOSSES = f"""
    WITH defaulted AS (FROM loan_panel WHERE default_time = 1 AND obs_time IS NOT NULL)
    SELECT id, obs_time, res_time, {_CORRECTED_LOSS} AS lgd_time, res_time IS NULL AS imputed
    FROM defaulted d
"""

_STANDARDIZED = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM train))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM train) AS z_{name}"""
    for name in (
        "cep_time",
        "equity_time",
        "interest_rate_time",
        "fico_orig_time",
        "retype_co_orig_time",
        "retype_pu_orig_time",
        "gdp_time",
    )
)

PREPARED_DEFAULTS = f"""
    WITH usable AS ({ECONOMIC_ROWS}),
    defaulted AS (FROM usable WHERE default_time = 1),
    train AS (FROM defaulted WHERE obs_time <= 26),
    corrected AS (
        SELECT *, {_CORRECTED_LOSS} AS loss,
               (SELECT list_sort(list_distinct(list(state_orig_time))) FROM usable) AS levels
        FROM defaulted d)
    SELECT id, obs_time, if(obs_time <= 26, 'train', 'test') AS split,
           CASE WHEN loss <= 0 THEN 0.0001 WHEN loss >= 1 THEN 0.9999 ELSE loss END AS lgd_time,
           {_STANDARDIZED},
           list_transform(levels[2:], lambda s: coalesce(s = state_orig_time, false)::INT)
               AS state_dummies
    FROM corrected
"""
