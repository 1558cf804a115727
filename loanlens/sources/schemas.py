"""Input table schemas. Time periods are integer numbers of quarters."""

# One row per loan and period. Rates and loan-to-value ratios are in percent.
PANEL_COLUMNS = {
    "id": "bigint",
    "obs_time": "bigint",
    "orig_time": "bigint",
    "first_time": "bigint",
    "mat_time": "bigint",
    "res_time": "bigint",
    "balance_time": "double",
    "ltv_time": "double",
    "interest_rate_time": "double",
    "rate_time": "double",
    "hpi_time": "double",
    "gdp_time": "double",
    "uer_time": "double",
    "retype_co_orig_time": "int",
    "retype_pu_orig_time": "int",
    "retype_sf_orig_time": "int",
    "investor_orig_time": "int",
    "balance_orig_time": "double",
    "fico_orig_time": "bigint",
    "ltv_orig_time": "double",
    "interest_rate_orig_time": "double",
    "state_orig_time": "string",
    "hpi_orig_time": "double",
    "default_time": "int",
    "payoff_time": "int",
    "status_time": "int",
    "lgd_time": "double",
    "recovery_res": "double",
}

# Deduplication key: panel rows that match on these columns are duplicates.
PANEL_KEY = ("id", "obs_time")

TABLE_COLUMNS = {
    "loan_panel": PANEL_COLUMNS,
    "panel_updates": {
        "update_id": "bigint",
        "received_at": "timestamp",
        **PANEL_COLUMNS,
    },
    "tape_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "loan_terms": {
        "id": "bigint",
        "pool_id": "bigint",
        "orig_time": "bigint",
        "mat_time": "bigint",
        "mat_time_observed": "bigint",
        "balance_orig_time": "double",
        "interest_rate_time": "double",
    },
    "macro_periods": {
        "obs_time": "bigint",
        "hpi": "double",
        "gdp": "double",
        "uer": "double",
        "risk_free_rate": "double",
    },
    "pd_scores": {
        "id": "bigint",
        "obs_time": "bigint",
        "model_name": "string",
        "portfolio": "string",
        "fit": "double",
        "outcome": "int",
        "recorded_at": "timestamp",
    },
    "lgd_scores": {
        "id": "bigint",
        "obs_time": "bigint",
        "model_name": "string",
        "fit": "double",
        "outcome": "double",
    },
    "watchlist": {
        "entry_id": "bigint",
        "id": "bigint",
        "reason": "string",
        "remark": "string",
    },
}


def table_schema(name: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_COLUMNS[name].items()
    )
