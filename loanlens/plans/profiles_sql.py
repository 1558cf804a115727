"""DuckDB reference queries for the profiling jobs."""

from loanlens.plans.conventions_sql import ECONOMIC_ROWS, PANEL_WITH_LIQUIDITY

COLUMN_COMPLETENESS = """
    WITH layout AS (
        SELECT column_name, (row_number() OVER () - 1)::INT AS ordinal,
               CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                                ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE loan_panel)),
    filled AS (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM loan_panel)
        ON COLUMNS(*) INTO NAME column_name VALUE n_present),
    sized AS (SELECT *, (SELECT count(*) FROM loan_panel) AS n_rows FROM layout)
    SELECT sized.*, n_present, n_rows - n_present AS n_missing
    FROM sized JOIN filled USING (column_name)
"""

FEATURE_SUMMARIES = """
    SELECT feature, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT COLUMNS(* EXCLUDE (id, state_orig_time))::DOUBLE FROM loan_panel)
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
    GROUP BY feature
"""

ORIGINATION_COUNTS = """
    SELECT coalesce(orig_time::VARCHAR, 'All') AS orig_label,
           coalesce(default_time::VARCHAR, 'All') AS default_label, count(*) AS n
    FROM loan_panel
    WHERE orig_time IS NOT NULL AND default_time IS NOT NULL
    GROUP BY CUBE (orig_time, default_time)
"""

RISK_BY_PERIOD = f"""
    SELECT obs_time, count(*) AS n, avg(default_time) AS default_rate,
           avg(fico_orig_time) AS mean_fico, avg(equity_time) AS mean_equity,
           avg(cep_time) AS mean_cep
    FROM ({ECONOMIC_ROWS})
    GROUP BY obs_time
"""

DEFAULT_RATES_BY_DIMENSION = """
    SELECT dimension, bucket, count(*) AS n, sum(default_time)::BIGINT AS defaults,
           avg(default_time) AS default_rate
    FROM (SELECT 'time' AS dimension, obs_time AS bucket, default_time
          FROM loan_panel WHERE obs_time IS NOT NULL
          UNION ALL
          SELECT 'vintage', least(greatest(orig_time, 0), 30), default_time
          FROM loan_panel WHERE orig_time IS NOT NULL
          UNION ALL
          SELECT 'age', least(obs_time - orig_time, 40), default_time
          FROM loan_panel WHERE obs_time - orig_time IS NOT NULL)
    WHERE default_time IS NOT NULL
    GROUP BY dimension, bucket
"""

LIQUIDITY_AND_EQUITY_SPREAD = f"""
    SELECT obs_time, quantile_cont(cep_time, 0.25) AS cep_p25,
           quantile_cont(cep_time, 0.5) AS cep_p50, quantile_cont(cep_time, 0.75) AS cep_p75,
           quantile_cont(equity_time, 0.25) AS equity_p25, avg(equity_time) AS equity_mean,
           quantile_cont(equity_time, 0.75) AS equity_p75
    FROM ({PANEL_WITH_LIQUIDITY})
    WHERE obs_time IS NOT NULL
    GROUP BY obs_time
"""

FEATURE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED (
        FROM (SELECT row_number() OVER () AS place, cep_time, equity_time,
                     default_time::DOUBLE AS default_time, fico_orig_time::DOUBLE AS fico_orig_time,
                     interest_rate_time, hpi_time, gdp_time, uer_time
              FROM ({PANEL_WITH_LIQUIDITY}))
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (place)))))
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n,
           nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
    FROM cells a JOIN cells b USING (place)
    GROUP BY ALL
"""

DEFAULT_RATES_BY_BAND = """
    SELECT feature, len(list_filter(edges, lambda edge: edge <= x))::INT AS band, count(*) AS n,
           count(*) - count(x) AS n_missing, avg(x) AS mean_value,
           avg(default_time) AS default_rate
    FROM (SELECT 'ltv_time' AS feature, ltv_time AS x, range(10, 141, 10) AS edges, default_time
          FROM loan_panel
          UNION ALL
          SELECT 'fico_orig_time', fico_orig_time, range(400, 801, 50), default_time
          FROM loan_panel)
    GROUP BY 1, 2
"""
