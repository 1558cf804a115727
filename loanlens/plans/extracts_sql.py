"""DuckDB reference queries for the extract jobs."""

from loanlens.plans.conventions_sql import PANEL_WITH_LIQUIDITY

PRIME_BORROWERS = """
    SELECT id, obs_time, gdp_time, fico_orig_time AS fico, ltv_time AS ltv,
           (floor(cents) + (rest > 0.5 OR rest = 0.5 AND floor(cents) % 2 <> 0)::INT)::DOUBLE / 100
               AS ltv_rounded,
           coalesce(ltv_time > 95, false)::INT AS high_ltv
    FROM (SELECT *, ltv_time::VARCHAR::DECIMAL(32, 20) * 100 AS cents, cents - floor(cents) AS rest
          FROM loan_panel)
    WHERE fico_orig_time >= 800
"""

WATCHLIST_HISTORIES = f"""
    SELECT id, obs_time, default_time, cep_time, equity_time
    FROM ({PANEL_WITH_LIQUIDITY})
    WHERE id IN (SELECT id FROM watchlist)
"""

PANEL_WITH_LAGGED_MACRO = """
    SELECT p.id, p.obs_time, p.default_time, earlier.obs_time AS lag_time, earlier.hpi AS hpi_1,
           earlier.gdp AS gdp_1, earlier.uer AS uer_1, earlier.risk_free_rate AS risk_free_rate_1
    FROM loan_panel p
    ASOF JOIN macro_periods earlier ON p.obs_time > earlier.obs_time
    WHERE p.obs_time IN (SELECT obs_time FROM macro_periods)
"""

_CURRENT_SCORES = """
    SELECT model_name, id, obs_time, fit
    FROM pd_scores
    WHERE obs_time IS NOT NULL AND fit IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, id, obs_time ORDER BY recorded_at DESC, fit DESC) = 1
"""

PANEL_WITH_CHAMPION_SCORES = f"""
    SELECT id, obs_time, state_orig_time, balance_time, default_time, fit
    FROM loan_panel JOIN ({_CURRENT_SCORES}) USING (id, obs_time)
    WHERE model_name = 'champion'
"""

ALIGNED_SCORES = f"""
    WITH scores AS ({_CURRENT_SCORES})
    SELECT id, obs_time, champion.fit AS champion_fit, challenger.fit AS challenger_fit,
           grades.fit AS grade_fit
    FROM (FROM scores WHERE model_name = 'champion') champion
    FULL JOIN (FROM scores WHERE model_name = 'challenger') challenger USING (id, obs_time)
    LEFT JOIN (FROM scores WHERE model_name = 'rating_grades') grades USING (id, obs_time)
"""
