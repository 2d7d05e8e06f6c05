"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("store_sales", "passengers", "forecast_requests", "sales_feed_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-7, abs_: float = 1e-9) -> int:
    """Assert a Spark result equals a DuckDB result, column names included; return the row count."""
    got_pdf = spark_df.toPandas()
    want_pdf = con.sql(sql).df()
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got, want = rows_of(got_pdf), rows_of(want_pdf)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"{g} != {w}"
    return len(got)
