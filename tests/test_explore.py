"""Column profiles against a brute-force pandas profile of the same rows."""

import math

import numpy as np
import pandas as pd

from tidemark.operators import explore as ex
from tidemark.plans import features

COLS = ["a", "b", "flag", "empty"]


def frame(spark):
    rng = np.random.default_rng(7)
    rows = []
    for s, n in (("S1", 41), ("S2", 7), ("S3", 1)):
        for k in range(n):
            a = None if k % 9 == 4 else float(rng.normal(1e6, 5e4))
            b = float(k % 5)                      # many repeated values
            flag = int(k % 3 == 0)
            rows.append((s, k, a, b, flag, None))
    return spark.createDataFrame(rows, "symbol string, i int, a double, b double, flag int, empty double")


def brute(pdf):
    out = {}
    for (s,), g in pdf.groupby(["symbol"]):
        for c in COLS:
            x = g[c].dropna().astype(float).sort_values().to_numpy()
            n = len(x)

            def q(p):
                if n == 0:
                    return None
                pos = (n - 1) * p
                lo = math.floor(pos)
                return x[lo] if pos == lo else x[lo] + (pos - lo) * (x[lo + 1] - x[lo])
            out[(s, c)] = dict(rows=len(g), missing=int(g[c].isna().sum()), distinct=len(set(x)),
                               min=x.min() if n else None, max=x.max() if n else None,
                               mean=x.mean() if n else None,
                               std=float(np.std(x, ddof=1)) if n > 1 else None,
                               q1=q(0.25), median=q(0.5), q3=q(0.75))
    return out


def test_feature_profile_matches_brute_force(spark):
    df = frame(spark)
    want = brute(df.toPandas())
    got = {(r["symbol"], r["feature"]): r.asDict() for r in ex.feature_profile(df, COLS).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col, v in w.items():
            g = got[k][col]
            if v is None:
                assert g is None, (k, col, g)
            else:
                assert g is not None and math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-9), (k, col, g, v)


def test_feature_histograms_match_brute_force(spark):
    import datetime as dt
    rng = np.random.default_rng(11)
    rows = []
    for s, n in (("S1", 61), ("S2", 9)):
        for k in range(n):
            a = None if k == 3 else float(np.round(rng.normal(0, 1), 1))   # rounded: repeated values
            rows.append((s, dt.date(2024, 1, 1) + dt.timedelta(days=k), a, 5.0))
    df = spark.createDataFrame(rows, "symbol string, date date, a double, const double")
    bins = 4
    got = {(r["symbol"], r["feature"], r["bin"]): r for r in
           ex.feature_histograms(df, ["a", "const"], bins).collect()}
    pdf = pd.DataFrame(rows, columns=["symbol", "date", "a", "const"])
    expected = 0
    for s, g in pdf.groupby("symbol"):
        half = g.sort_values("date").head(len(g) // 2)
        for c in ("a", "const"):
            x = half[c].dropna().to_numpy()
            lo, hi = x.min(), x.max()
            idx = np.zeros(len(x), int) if hi == lo else np.minimum(
                np.floor(bins * (x - lo) / (hi - lo)).astype(int), bins - 1)
            for b in range(bins):
                r = got[(s, c, b)]
                expected += 1
                assert r["rows"] == int((idx == b).sum())
                if hi == lo:
                    assert r["density"] is None
                else:
                    width = (hi - lo) / bins
                    assert math.isclose(r["density"], r["rows"] / (len(x) * width), rel_tol=1e-9)
    assert len(got) == expected


def write_bars(spark, path, rows):
    spark.range(rows).selectExpr(
        "concat('S', id % 11, '.csv') AS src_file", "date_add(date'2000-01-01', int(id div 11)) AS bar_date",
        *(f"100 + sin(id) + {k} AS {c}" for k, c in enumerate(("low", "open", "close", "adj_close", "high"))),
        "double(1000 + id) AS volume").write.parquet(str(path / "vendor_bars.parquet"))


def test_feature_tasks_are_no_more_than_cores_need(spark, tmp_path):
    """Every task prepares all indicators first, so small ones cost more than they share out."""
    write_bars(spark, tmp_path, 40000)
    assert features.load_features(spark, str(tmp_path)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism + 1


def test_feature_tasks_are_sized_by_their_bars(spark, tmp_path, monkeypatch):
    write_bars(spark, tmp_path, 660)
    monkeypatch.setattr(features, "BARS_PER_TASK", 64)
    assert features.load_features(spark, str(tmp_path)).rdd.getNumPartitions() == 11


def test_long_rows_stay_in_their_partition(spark):
    """A profile needs no shuffle beyond the one that brought each series together."""
    df = frame(spark).repartition(5, "symbol")
    for out in (ex.feature_profile(df, COLS), ex.feature_drift(df.selectExpr("*", "if(i < 4, 'train', 'val') AS role"), COLS)):
        assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
