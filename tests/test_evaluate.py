import datetime as dt

import numpy as np

from tests.bars import EIGHT_SCORES
from tidemark.operators import signals as sig


def _scores(spark, values, labels=None):
    rows = [("m", "S", "val", dt.date(2020, 1, 1) + dt.timedelta(days=k), float(p),
             None if labels is None else labels[k]) for k, p in enumerate(values)]
    return spark.createDataFrame(rows, "model string, symbol string, role string, date date, "
                                       "pred_up_proba double, label int")


def test_signals(spark):
    df = _scores(spark, EIGHT_SCORES)
    th = {"val": (0.33, 0.37)}
    ls = [r["signal"] for r in sig.long_short_signal(df, th).orderBy("date").collect()]
    assert ls == [1, 1, 0, -1, -1, 1, 0, -1]
    lo = [r["signal"] for r in sig.long_only_signal(df, th).orderBy("date").collect()]
    assert lo == [1, 0, 0, 0, 0, 1, 0, 0]
    held = sig.hold_position(sig.long_short_signal(df, th), ["model", "symbol", "role"])
    assert [r["position"] for r in held.orderBy("date").collect()] == [1, 1, 1, -1, -1, 1, 1, -1]


def test_decile_strength_both_sides(spark):
    dec = [.3222, .3366, .3463, .3556, .3669, .3776, .3904, .4059, .4316]
    probes = [d - 0.001 for d in dec] + [d + 0.001 for d in dec]
    df = _scores(spark, probes)
    deciles = spark.createDataFrame([("m", "S", "val", k + 1, v) for k, v in enumerate(dec)],
                                    "model string, symbol string, role string, k int, value double")
    got = [round(r["strength"], 6) for r in sig.decile_strength(df, deciles).orderBy("date").collect()]
    assert got == [1, .8, .6, .4, .2, .2, .4, .6, .8] + [.8, .6, .4, .2, .2, .4, .6, .8, 1]
