"""Loan book test data. All rows added or modified here are synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from loanlens.sources.schemas import PANEL_COLUMNS, TABLE_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def read_pandas_table(book_path: str, table_name: str = "loan_panel") -> pd.DataFrame:
    return pq.read_table(f"{book_path}/{table_name}.parquet").to_pandas()


def add_file(book_path: Path, table_name: str, df: pd.DataFrame) -> str:
    """Append a Parquet file to a loan book table, filling columns missing from ``df`` with null."""
    table_dir = Path(book_path) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = {
        column: pa.array(
            df[column] if column in df else [None] * len(df), ARROW_TYPES[dtype]
        )
        for column, dtype in TABLE_COLUMNS[table_name].items()
    }
    pq.write_table(
        pa.table(columns), table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(book_path)


def write_edge_case_book(source_path: str, target_path: Path) -> str:
    rng = np.random.default_rng(7)
    tables = {name: read_pandas_table(source_path, name) for name in TABLE_COLUMNS}
    tables["loan_panel"] = _make_edge_case_panel(tables["loan_panel"], rng)
    tables["pd_scores"] = _make_edge_case_scores(tables["pd_scores"])

    lgd_scores = tables["lgd_scores"].dropna()
    tables["lgd_scores"] = pd.concat(
        [
            tables["lgd_scores"],
            lgd_scores.head(30).assign(model_name="one_outcome", outcome=0.1),
        ]
    )
    terms = tables["loan_terms"]
    terms.loc[rng.random(len(terms)) < 1 / 3, "pool_id"] = 1
    for name in ("panel_updates", "watchlist"):
        tables[name] = _add_skew(
            tables[name], tables[name].dropna(subset=["id"]).head(1)
        )
    tables["watchlist"]["entry_id"] = range(len(tables["watchlist"]))
    tables["macro_periods"].loc[lambda macro: macro.obs_time == 10, "hpi"] = 0.0

    for name, table in tables.items():
        shuffled = table.sample(frac=1, random_state=1)
        for part in range(3):
            add_file(target_path, name, shuffled.iloc[part::3])
    return str(target_path)


def _add_skew(df: pd.DataFrame, hot_key_row: pd.DataFrame) -> pd.DataFrame:
    """Append copies of ``hot_key_row`` so that they make up a third of the result."""
    return pd.concat([df, hot_key_row.iloc[[0] * (len(df) // 2)]], ignore_index=True)


def _make_edge_case_panel(
    panel: pd.DataFrame, rng: np.random.Generator
) -> pd.DataFrame:
    panel = panel.drop_duplicates().reset_index(drop=True)

    def sample_mask(fraction: float) -> np.ndarray:
        return rng.random(len(panel)) < fraction

    for column in list(PANEL_COLUMNS)[2:]:
        panel.loc[sample_mask(0.01), column] = None
    for ltv in (0.0, 10.0, 71.125, 80.0, 95.0, 100.0, 140.0, -5.0):
        panel.loc[sample_mask(0.003), "ltv_time"] = ltv
    for state in ("cA", "Ñ", "C A", "a`b.c"):
        panel.loc[sample_mask(0.002), "state_orig_time"] = state
    panel.loc[sample_mask(0.02) & (panel.obs_time > 30), "state_orig_time"] = "ZZ"
    panel.loc[sample_mask(0.002), "balance_time"] = 0.0
    panel = panel[panel.obs_time != 13]
    skew_candidates = panel.dropna(
        subset=panel.columns.drop(["res_time", "lgd_time", "recovery_res"])
    )
    skew_candidates = skew_candidates.query(
        "obs_time == 20 and state_orig_time == 'CA' and default_time == 0"
    )
    return _add_skew(
        panel, skew_candidates.query("fico_orig_time <= 650").nsmallest(1, "id")
    )


def _make_edge_case_scores(scores: pd.DataFrame) -> pd.DataFrame:
    non_null_scores = scores.dropna()
    defaults = non_null_scores.query("outcome == 1")
    non_defaults = non_null_scores.query("outcome == 0")
    sample = pd.concat([defaults.head(5), non_defaults.head(26)])
    edge_cases = [
        sample.assign(model_name="constant", fit=0.1),
        sample.assign(model_name="perfect", fit=sample.outcome),
        sample.assign(model_name="Champion", fit=np.arange(len(sample)) % 21 / 20),
        sample.assign(model_name="rating_grades", fit=np.arange(len(sample)) % 2),
        non_defaults.head(20).assign(model_name="no_defaults"),
        defaults.head(1).assign(model_name="one_row"),
        sample.assign(model_name="no_outcomes", outcome=np.nan),
    ]
    hot_key_row = non_defaults.query("model_name == 'rating_grades'").head(1)
    return _add_skew(pd.concat([scores, *edge_cases]), hot_key_row)
