"""DuckDB SQL fragments shared across queries."""

# The loan panel with liquidity and equity features; property value is floored at 100,000.
PANEL_WITH_LIQUIDITY = """
    SELECT *, 1 - ltv_time / 100 AS equity_time,
           (balance_orig_time * (pow(g, m) - pow(g, obs_time - orig_time))
                / nullif(pow(g, m) - 1, 0) - balance_time)
               / CASE WHEN house < 100000 THEN 100000 ELSE house END AS cep_time
    FROM (SELECT *, 1 + interest_rate_time / 400 AS g, mat_time - orig_time AS m,
                 100 * balance_orig_time / nullif(ltv_orig_time, 0) AS house
          FROM loan_panel)
"""

# Rows valid for modelling, with liquidity and equity features and no property value floor.
ECONOMIC_ROWS = """
    SELECT * FROM (
        SELECT *,
               r * balance_orig_time / nullif(1 - pow(1 + r, orig_time - mat_time), 0) AS annuity,
               balance_orig_time * growth - annuity * (growth - 1) / nullif(r, 0)
                   AS balance_scheduled_time,
               balance_orig_time / nullif(ltv_orig_time / 100, 0) AS property_orig_time,
               (balance_scheduled_time - balance_time) / nullif(property_orig_time, 0) AS cep_time,
               1 - ltv_time / 100 AS equity_time
        FROM (SELECT *, interest_rate_time / 400 AS r,
                     pow(1 + interest_rate_time / 400, obs_time - orig_time) AS growth
              FROM loan_panel
              WHERE obs_time + default_time + ltv_time + fico_orig_time IS NOT NULL))
    WHERE cep_time IS NOT NULL
"""

# The standard normal 99% quantile.
Z_99 = "2.3263478740408408e0"
