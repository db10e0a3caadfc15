"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(type).eq(bool).all() and len(s.dropna()):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64") + 0.0  # folds -0.0 into 0.0
        if s.dtype == object:
            s = s.map(lambda v: tuple(v.tolist() if isinstance(v, np.ndarray) else v)
                      if isinstance(v, (list, tuple, np.ndarray)) else v)
        out[c] = s
    return out


def assert_same_rows(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, atol: float = 1e-6, rtol: float = 1e-6,
                     label: str = "") -> None:
    """Same column names, same row count and the same rows in some order (floats within tolerance)."""
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(oracle_pdf.columns), f"{label}: columns {cols} vs {list(oracle_pdf.columns)}"
    assert len(spark_pdf) == len(oracle_pdf), f"{label}: {len(spark_pdf)} rows vs {len(oracle_pdf)}"
    a, b = _normalise(spark_pdf, cols), _normalise(oracle_pdf, cols)
    numeric = [c for c in cols if pd.api.types.is_float_dtype(a[c]) and pd.api.types.is_float_dtype(b[c])]
    exact = [c for c in cols if c not in numeric]
    # Sort by the exact columns first, then by rounded numbers, so near-equal floats line up.
    def key(df):
        k = df.copy()
        for c in numeric:
            k[c] = k[c].round(4)
        return k.astype(str)
    order_a = key(a).sort_values(exact + numeric, kind="stable").index
    order_b = key(b).sort_values(exact + numeric, kind="stable").index
    a, b = a.loc[order_a].reset_index(drop=True), b.loc[order_b].reset_index(drop=True)
    for c in exact:
        left, right = a[c].astype(str).where(a[c].notna(), "<null>"), b[c].astype(str).where(b[c].notna(), "<null>")
        bad = left != right
        assert not bad.any(), f"{label}: column {c} differs, e.g. {left[bad].head(3).tolist()} vs {right[bad].head(3).tolist()}"
    for c in numeric:
        x, y = a[c].to_numpy(float), b[c].to_numpy(float)
        same = np.isclose(x, y, atol=atol, rtol=rtol, equal_nan=True)
        assert same.all(), f"{label}: column {c} differs at {np.flatnonzero(~same)[:3]}: {x[~same][:3]} vs {y[~same][:3]}"
