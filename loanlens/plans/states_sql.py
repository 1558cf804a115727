"""DuckDB reference query for state-level default rates."""

STATE_RATE_MATRIX = """
    WITH kept AS (
        FROM loan_panel
        WHERE obs_time + default_time IS NOT NULL
          AND state_orig_time NOT IN ('AL', 'AK', 'AR', 'ND', 'SD', 'MT', 'DE', 'WV', 'VT', 'ME',
                                      'NE', 'NH', 'MS', 'VI', 'DC', 'PR', 'nan')),
    grid AS (
        SELECT obs_time,
               unnest((SELECT list(DISTINCT state_orig_time) FROM kept)) AS state_orig_time
        FROM (SELECT DISTINCT obs_time FROM kept))
    SELECT obs_time, state_orig_time, count(default_time) AS n,
           coalesce(avg(default_time), 0) AS default_rate
    FROM grid LEFT JOIN kept USING (obs_time, state_orig_time)
    GROUP BY ALL
"""
