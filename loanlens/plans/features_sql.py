"""DuckDB reference queries for the feature jobs."""

from loanlens.plans.conventions_sql import ECONOMIC_ROWS

ECONOMIC_FEATURES = f"""
    SELECT id, obs_time, default_time, annuity, balance_scheduled_time, property_orig_time,
           cep_time, equity_time,
           if(first_time IS NULL, NULL, least(obs_time - first_time + 1, 40)) AS age,
           if(first_time IS NULL, NULL, least(obs_time - first_time, 39)) AS age_1,
           if(first_time IS NULL, NULL, greatest(age_1, 1)) AS age_1f,
           age * age AS age2,
           least(greatest(orig_time, 0), 30) AS vintage,
           vintage * vintage AS vintage2
    FROM ({ECONOMIC_ROWS})
"""

REINDEXED_LTV = """
    SELECT p.id, p.obs_time, p.ltv_time,
           balance_orig_time / nullif(ltv_orig_time / 100, 0) * today.hpi / nullif(origin.hpi, 0)
               AS house_value,
           100 * balance_time / nullif(house_value, 0) AS ltv_revised
    FROM loan_panel p
    LEFT JOIN macro_periods today ON today.obs_time = p.obs_time
    LEFT JOIN macro_periods origin ON origin.obs_time = p.orig_time
"""

REPAYMENT_SCHEDULES = """
    WITH periods AS (
        SELECT id, unnest(range(orig_time, mat_time)) AS obs_time, orig_time,
               balance_orig_time AS b, nullif(interest_rate_time / 400, 0) AS r,
               mat_time - orig_time AS m, mat_time_observed - orig_time AS m_observed
        FROM loan_terms WHERE mat_time > orig_time),
    payments AS (
        SELECT *, obs_time - orig_time AS k, pow(1 + r, obs_time - orig_time) AS growth,
               r * b / (1 - pow(1 + r, -m)) AS annuity,
               if(m_observed > 0, r * b / (1 - pow(1 + r, -m_observed)), NULL) AS annuity_observed
        FROM periods)
    SELECT id, obs_time, annuity,
           if(annuity IS NULL, NULL, greatest(b * growth - annuity * (growth - 1) / r, 0))
               AS balance_scheduled,
           annuity_observed,
           CASE WHEN annuity_observed IS NULL THEN NULL WHEN k >= m_observed THEN 0
                ELSE greatest(b * growth - annuity_observed * (growth - 1) / r, 0)
           END AS balance_observed
    FROM payments
"""

FILLED_CREDIT_SCORES = """
    SELECT id, obs_time, fico_orig_time,
           len(list_filter(range(400, 801, 50), lambda edge: edge <= fico_orig_time))::INT
               AS fico_band,
           coalesce(fico_orig_time, 627.524e0) AS fico_constant,
           coalesce(fico_orig_time, (SELECT median(fico_orig_time::DOUBLE) FROM loan_panel))
               AS fico_median,
           coalesce(fico_orig_time,
                    (SELECT regr_intercept(fico_orig_time, ltv_time) FROM loan_panel)
                    + (SELECT regr_slope(fico_orig_time, ltv_time) FROM loan_panel) * ltv_time)
               AS fico_regression
    FROM loan_panel
"""

WINSORIZED_LTV = """
    SELECT id, obs_time, ltv_time,
           CASE WHEN ltv_time < low THEN low WHEN ltv_time > high THEN high ELSE ltv_time END
               AS ltv_winsorized,
           coalesce(ltv_time < low OR ltv_time > high, false) AS is_outlier
    FROM (SELECT *, (SELECT quantile_cont(ltv_time, 0.01) FROM loan_panel) AS low,
                 (SELECT quantile_cont(ltv_time, 0.99) FROM loan_panel) AS high
          FROM loan_panel)
"""

SCALED_FEATURES = """
    WITH train AS (FROM loan_panel WHERE obs_time <= 26)
    SELECT id, obs_time,
           (fico_orig_time - (SELECT avg(fico_orig_time) FROM train))
               / (SELECT coalesce(nullif(stddev_pop(fico_orig_time), 0), 1) FROM train) AS z_fico,
           (ltv_orig_time - (SELECT avg(ltv_orig_time) FROM train))
               / (SELECT coalesce(nullif(stddev_pop(ltv_orig_time), 0), 1) FROM train)
               AS z_ltv_orig,
           (ltv_time - (SELECT min(ltv_time) FROM train))
               / (SELECT nullif(max(ltv_time) - min(ltv_time), 0) FROM train) AS ltv_minmax,
           fico_orig_time / 1000 AS fico_decimal,
           ln(if(balance_time > 0, balance_time, NULL)) AS balance_log,
           balance_time / nullif(balance_orig_time, 0) AS balance_ratio
    FROM loan_panel
"""

LTV_BASIS_TERMS = """
    SELECT *, list_transform(range(1, 15), lambda level: (level = band)::INT) AS band_dummies
    FROM (SELECT id, obs_time, ltv_time AS power_1, pow(ltv_time, 2) AS power_2,
                 pow(ltv_time, 3) AS power_3, greatest(ltv_time - 80, 0) AS relative_80,
                 greatest(ltv_time - 120, 0) AS relative_120,
                 greatest(ltv_time, 80) AS absolute_80, greatest(ltv_time, 120) AS absolute_120,
                 len(list_filter(range(10, 141, 10), lambda edge: edge <= ltv_time))::INT AS band
          FROM loan_panel)
"""
