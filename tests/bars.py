"""Small bar tables built by the tests."""

import datetime as dt

BAR_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume long"

# Eight consecutive bars with hand-computed indicator values.
EIGHT_BARS = [(10, 11, 9, 10, 100), (10, 12, 10, 11, 200), (11, 11, 11, 11, 50), (11, 12, 9, 10, 300),
              (9, 10, 8, 9, 150), (9, 11, 9, 10, 100), (10, 13, 10, 12, 400), (12, 12, 10, 11, 200)]
EIGHT_SCORES = [0.40, 0.37, 0.35, 0.33, 0.30, 0.38, 0.36, 0.20]


def day(k: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=k)


def eight_bars(spark, symbol="X"):
    rows = [(symbol, day(k), float(o), float(h), float(l), float(c), v)
            for k, (o, h, l, c, v) in enumerate(EIGHT_BARS)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def random_walk(n: int, seed: int = 1, start: float = 100.0):
    import numpy as np
    rng = np.random.default_rng(seed)
    close = start * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
    opn = close * np.exp(rng.normal(0, 0.005, n))
    high = np.maximum(opn, close) * (1 + np.abs(rng.normal(0, 0.004, n)))
    low = np.minimum(opn, close) * (1 - np.abs(rng.normal(0, 0.004, n)))
    vol = rng.integers(0, 10_000, n)
    return opn, high, low, close, vol


def walk_frame(spark, n: int, symbol="W", seed: int = 1):
    o, h, l, c, v = random_walk(n, seed)
    rows = [(symbol, day(k), float(o[k]), float(h[k]), float(l[k]), float(c[k]), int(v[k]))
            for k in range(n)]
    return spark.createDataFrame(rows, BAR_SCHEMA)
