import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.bars import EIGHT_BARS, EIGHT_SCORES, day
from tidemark.operators import returns as ret
from tidemark.operators import signals as sig

KEYS = ["model", "symbol", "role"]


def scored(spark):
    rows = [("m", "X", "val", day(k), float(o), float(h), float(l), float(c), v, EIGHT_SCORES[k])
            for k, (o, h, l, c, v) in enumerate(EIGHT_BARS)]
    df = spark.createDataFrame(rows, "model string, symbol string, role string, date date, open double, "
                                     "high double, low double, close double, volume long, pred_up_proba double")
    return sig.long_short_signal(df, {"val": (0.33, 0.37)})


def test_net_returns_example(spark):
    df = scored(spark).withColumn("return_b1d", F.ln("close") - F.ln(F.lag("close").over(
        __import__("pyspark.sql").sql.Window.partitionBy("symbol").orderBy("date"))))
    df = ret.net_returns(ret.turnover(ret.gross_returns(df, KEYS), KEYS), 0.002, KEYS)
    rows = df.orderBy("date").collect()
    assert [r["turnover"] for r in rows] == [0, 0, 0, 1, 1, 0, 2, 1]
    got = [round(r["net_value"], 6) for r in rows[1:]]
    assert got == [1.1, 1.1, 1.097802, 1.217343, 1.095609, 1.309482, 1.306866]


def first_touch(lot, bars, n_atr, stop_loss, take_profit):
    """Date, price and reason of a lot's exit, bar by bar."""
    smallest = None
    for k, bar in enumerate(b for b in bars if lot["entry_date"] <= b["date"] <= lot["exit_date"]):
        if k and smallest is not None:
            for on, way, why in ((stop_loss, -lot["side"], "stop_loss"), (take_profit, lot["side"], "take_profit")):
                level = lot["entry_price"] + way * n_atr * smallest
                if on and (bar["high"] >= level if way > 0 else bar["low"] <= level):
                    return bar["date"], (max if way > 0 else min)(bar["open"], level), why
        if bar["size"] and bar["atr"] is not None:
            smallest = min(bar["atr"], smallest or bar["atr"])
    return lot["exit_date"], lot["exit_price"], lot["exit_reason"]
