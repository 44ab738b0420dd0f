"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        v = float(f"{v:.{digits}g}")
        return int(v) if v.is_integer() else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        # pandas reads SQL dates as midnight timestamps.
        return pd.Timestamp(v)
    return v


def _scalar_null(x):
    """Nulls of any kind (None, NaN, NaT, pd.NA) become None; NaN and null compare equal."""
    if isinstance(x, (list, tuple)) or hasattr(x, "tolist") and not isinstance(x, (int, float)):
        return x
    try:
        return None if pd.isna(x) else x
    except (TypeError, ValueError):
        return x


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(_scalar_null(x), digits) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 10) -> int:
    """Assert equal multisets of rows (floats compared to ``digits`` significant digits)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows_of(got, cols, digits), rows_of(want, cols, digits)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from the reference SQL"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
    return len(g)
