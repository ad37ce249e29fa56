import math

import numpy as np
import pytest

from tests.bars import eight_bars, random_walk, walk_frame
from tidemark.operators import indicators as ind


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("date").select(*cols).collect()]


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_eight_bar_example(spark):
    df = eight_bars(spark)
    df = ind.add_rolling_price(df, [3])
    df = ind.add_ewma(df, [3])
    df = ind.add_rsi(df, [3])
    df = ind.add_atr_wilder(df, [3])
    df = ind.add_atr_sma(df, 3)
    df = ind.add_chaikin_ad(df)
    df = ind.add_obv(df)
    got = _rows(df, ["price_3d_std", "price_3d_ewma", "rsi_3d", "atr_3d", "atr_sma", "chaikin", "obv"])
    expected = [
        (None, None, None, None, 1.666667, 0, 100),
        (None, None, None, None, 1.666667, 0, 300),
        (0.577350, 10.857143, None, None, 1.666667, 0, 300),
        (0.577350, 10.400000, 50.000000, 1.666667, 1.666667, -100, 0),
        (1.000000, 9.677419, 28.571429, 1.777778, 1.666667, -100, -150),
        (0.577350, 9.841270, 56.521739, 1.851852, 2.333333, -100, -50),
        (1.527525, 10.929134, 80.000000, 2.234568, 2.333333, 33.333333, 350),
        (1.000000, 10.964706, 56.939502, 2.156379, 2.333333, 33.333333, 150)]
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)


def _loop_ewma(x, n):
    q = 1 - 2 / (n + 1)
    num = den = 0.0
    out = []
    for i, v in enumerate(x):
        num = q * num + v
        den = q * den + 1
        out.append(num / den if i >= n - 1 else None)
    return out


def _loop_wilder(x, n, start):
    """Seeded at row n by the mean of rows start..n, then smoothed with a = 1/n."""
    out = [None] * len(x)
    if len(x) <= n:
        return out
    y = sum(x[start:n + 1]) / (n + 1 - start)
    out[n] = y
    for i in range(n + 1, len(x)):
        y = y * (n - 1) / n + x[i] / n
        out[i] = y
    return out


def _loop_ema(x, a, seed_at, seed):
    out = [None] * len(x)
    if len(x) <= seed_at:
        return out
    y = seed
    out[seed_at] = y
    for i in range(seed_at + 1, len(x)):
        y = y * (1 - a) + a * x[i]
        out[i] = y
    return out


def test_recurrences_match_loops_on_long_series(spark):
    n = 5000
    o, h, l, c, v = random_walk(n, seed=7)
    df = walk_frame(spark, n, seed=7)
    df = ind.add_ewma(df, [5, 20])
    df = ind.add_rsi(df, [10])
    df = ind.add_atr_wilder(df, [5])
    df = ind.add_macd(df)
    got = df.orderBy("date").select("price_5d_ewma", "price_20d_ewma", "rsi_10d", "atr_5d",
                                    "macd", "macdsignal").collect()
    e5, e20 = _loop_ewma(c, 5), _loop_ewma(c, 20)
    d = np.diff(c, prepend=np.nan)
    gain = [None] + [max(x, 0.0) for x in d[1:]]
    loss = [None] + [max(-x, 0.0) for x in d[1:]]
    G = _loop_wilder([0.0] + gain[1:], 10, 1)
    L = _loop_wilder([0.0] + loss[1:], 10, 1)
    tr = [None] + [max(h[i] - l[i], abs(h[i] - c[i - 1]), abs(l[i] - c[i - 1])) for i in range(1, n)]
    atr = _loop_wilder([0.0] + tr[1:], 5, 1)
    slow = _loop_ema(c, 2 / 27, 25, float(np.mean(c[0:26])))
    fast = _loop_ema(c, 2 / 13, 25, float(np.mean(c[14:26])))
    m = [None if s is None else f - s for f, s in zip(fast, slow)]
    sig = _loop_ema([0.0 if x is None else x for x in m], 2 / 10, 33, float(np.mean(m[25:34])))
    for i, r in enumerate(got):
        assert _close(r["price_5d_ewma"], e5[i], 1e-9)
        assert _close(r["price_20d_ewma"], e20[i], 1e-9)
        rsi = None if G[i] is None else (0.0 if G[i] + L[i] == 0 else 100 * G[i] / (G[i] + L[i]))
        assert _close(r["rsi_10d"], rsi, 1e-9)
        assert _close(r["atr_5d"], atr[i], 1e-9)
        assert _close(r["macd"], m[i] if i >= 33 else None, 1e-8)
        assert _close(r["macdsignal"], sig[i] if i >= 33 else None, 1e-8)


@pytest.mark.parametrize("n,kept", [(34, 0), (35, 1), (60, 26)])
def test_feature_table_keeps_rows_33_to_n_minus_2(spark, n, kept):
    df = ind.feature_table(walk_frame(spark, n, seed=n))
    assert df.count() == kept
    assert df.columns == ind.FEATURE_COLUMNS


def test_symbols_and_input_order_do_not_matter(spark):
    a = walk_frame(spark, 80, "A", seed=3)
    b = walk_frame(spark, 80, "B", seed=4)
    both = a.unionByName(b).orderBy("volume").repartition(3)
    alone = {r["date"]: r for r in ind.feature_table(a).collect()}
    mixed = {r["date"]: r for r in ind.feature_table(both).filter("symbol = 'A'").collect()}
    assert alone.keys() == mixed.keys()
    for k in alone:
        for c in ind.FEATURE_COLUMNS:
            x, y = alone[k][c], mixed[k][c]
            assert x == y or _close(x, y, 1e-12), (k, c, x, y)


def test_appending_bars_changes_no_earlier_row(spark):
    short = ind.feature_table(walk_frame(spark, 100, seed=5).filter("date < '2024-03-20'"))
    full = ind.feature_table(walk_frame(spark, 100, seed=5))
    s = {r["date"]: r for r in short.collect()}
    f = {r["date"]: r for r in full.collect()}
    for k, r in s.items():
        for c in ind.FEATURE_COLUMNS:
            assert r[c] == f[k][c] or _close(r[c], f[k][c], 1e-12), (k, c)


def test_constant_prices_and_zero_volume(spark):
    from tests.bars import BAR_SCHEMA, day
    rows = [("C", day(k), 5.0, 5.0, 5.0, 5.0, 0) for k in range(60)]
    df = ind.feature_table(spark.createDataFrame(rows, BAR_SCHEMA))
    r = df.first()
    assert r["rsi_5d"] == 0.0 and r["atr_5d"] == 0.0 and r["chaikin"] == 0.0 and r["obv"] == 0.0
    assert r["forward_move"] == 0 and r["is_boll5_gold"] == 0


def _loop_cross(closes, short, long):
    def sma(k, n):
        if k + 1 < n:
            return None
        total = 0.0
        for x in closes[k + 1 - n:k + 1]:
            total += x
        return total / n
    out = []
    for k in range(len(closes)):
        s, l = sma(k, short), sma(k, long)
        ps, pl = (sma(k - 1, short), sma(k - 1, long)) if k else (None, None)
        if None in (s, l, ps, pl):
            out.append(0)
        elif ps < pl and s > l:
            out.append(1)
        elif ps > pl and s < l:
            out.append(-1)
        else:
            out.append(0)
    return out


def test_sma_cross_signal_needs_strict_crossings(spark):
    from tests.bars import BAR_SCHEMA, day
    # Flat, then up, down and up again: flat stretches give equal averages (no signal).
    closes = [10.0] * 8 + [10.0 + k for k in range(10)] + [19.0 - k for k in range(12)] + [8.0 + k for k in range(10)]
    rows = [("S", day(k), c, c, c, c, 1) for k, c in enumerate(closes)]
    got = [r["signal"] for r in ind.add_sma_cross_signal(spark.createDataFrame(rows, BAR_SCHEMA), 3, 5)
           .orderBy("date").collect()]
    assert got == _loop_cross(closes, 3, 5)
    assert got.count(1) >= 1 and got.count(-1) >= 1
