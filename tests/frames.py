"""The test tables, and helpers that compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["zones", "observations", "capture_log", "payloads", "access_log", "keyed_entries", "run_log_lines",
          "item_starts"]

# Folder holding sf0.001, sf0.01 and sf0.1; there is deliberately no default.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def rows_of(records, cols):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in cols))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, float_tol: float = 1e-9, cols=None):
    cols = cols or list(spark_df.columns)
    got = sorted(rows_of([r.asDict() for r in spark_df.collect()], cols), key=_key)
    want = sorted(rows_of(duck_df.to_dict("records"), cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, w)
                else:
                    assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (c, g, w)
            else:
                if hasattr(a, "item"):
                    a = a.item()
                if hasattr(b, "item"):
                    b = b.item()
                assert a == b, (c, g, w)
