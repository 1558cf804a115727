"""DuckDB reference queries for the ingestion jobs."""

MERGED_PANEL = """
    SELECT * EXCLUDE (update_id, received_at)
    FROM (SELECT * FROM panel_updates UNION ALL BY NAME SELECT * FROM loan_panel)
    WHERE obs_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, obs_time ORDER BY received_at DESC NULLS LAST, update_id DESC) = 1
"""

NUMBERED_PANEL = """
    SELECT row_number() OVER (ORDER BY id, obs_time NULLS LAST) - 1 AS row_no,
           id, obs_time, default_time
    FROM loan_panel
"""
