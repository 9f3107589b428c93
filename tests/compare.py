"""Helpers to compare a Spark result with a DuckDB result of the expected SQL."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("review_feed", "review_history", "review_backfill", "model_calls", "topic_labels", "app_info", "feed_lines")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def diff_results(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, ignore=()) -> str | None:
    """None when both results hold the same rows (as bags), else a short report."""
    cols = [c for c in spark_pdf.columns if c not in ignore]
    missing = [c for c in cols if c not in ref_pdf.columns]
    if missing:
        return f"expected result lacks columns {missing}"
    a, b = rows_of(spark_pdf, cols), rows_of(ref_pdf, cols)
    if len(a) != len(b):
        return f"row count {len(a)} != expected {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return f"first difference at sorted row {i}:\n spark={x}\n ref  ={y}"
    return None
