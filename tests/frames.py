"""Helpers to compare a Spark result with an independent DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["vendor_bars", "trade_ticks", "model_scores", "fit_history", "result_cells",
          "strategy_grid", "model_grid", "feature_spec"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, duck_rows: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                abs_tol: float = 1e-9, max_report: int = 5) -> int:
    """Compare two results as keyed row sets; returns the number of rows compared."""
    left = spark_df.toPandas()
    right = duck_rows
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    lk = {tuple(_norm(r[k]) for k in keys): r for _, r in left.iterrows()}
    rk = {tuple(_norm(r[k]) for k in keys): r for _, r in right.iterrows()}
    assert len(lk) == len(left), "duplicate keys in the Spark result"
    missing = set(rk) - set(lk)
    extra = set(lk) - set(rk)
    assert not missing and not extra, (
        f"{len(missing)} keys missing, {len(extra)} extra; e.g. {list(missing)[:3]} {list(extra)[:3]}")
    bad = []
    for k, lrow in lk.items():
        rrow = rk[k]
        for c in cols:
            a, b = _norm(lrow[c]), _norm(rrow[c])
            if not _close(a, b, rel, abs_tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} cells differ, e.g. {bad[:max_report]}"
    return len(lk)
