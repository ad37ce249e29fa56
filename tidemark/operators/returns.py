"""Column-wise (vectorised) backtests: returns of holding yesterday's signal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.series import keys_of, ordered, running, whole, with_series_index

SCORE_KEYS = ("model", "symbol", "role")


def gross_returns(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, signal: str = "signal",
                  ret: str = "return_b1d", prefix: str = "") -> DataFrame:
    """``held`` = previous row's signal; ``gross = held * return``; ``value = exp(running sum)``.

    ``held`` and ``value`` are NULL on the first row; 0 means flat.
    """
    keys = keys_of(keys)
    df = with_series_index(df, keys)
    held, gross, value = f"{prefix}held", f"{prefix}gross", f"{prefix}value"
    df = df.withColumn(held, F.lag(signal).over(ordered(keys)).cast("int"))
    df = df.withColumn(gross, F.col(held) * F.col(ret))
    first = F.col("_i") == 0
    return df.withColumn(value, F.when(~first, F.exp(F.sum(gross).over(running(keys)))))


def turnover(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, held: str = "held",
             prefix: str = "") -> DataFrame:
    """``turnover = |held - previous held|`` (0 when either is NULL), and per series the
    number and share of days with a trade."""
    keys = keys_of(keys)
    df = with_series_index(df, keys)
    t = f"{prefix}turnover"
    df = df.withColumn(t, F.coalesce(F.abs(F.col(held) - F.lag(held).over(ordered(keys))),
                                     F.lit(0)).cast("int"))
    w = whole(keys)
    return df.withColumns({
        f"{prefix}trade_days": F.count_if(F.col(t) > 0).over(w),
        f"{prefix}trade_share": F.count_if(F.col(t) > 0).over(w) / F.count(F.lit(1)).over(w)})


def net_returns(df: DataFrame, commission: float = 0.002, keys: Sequence[str] = SCORE_KEYS,
                prefix: str = "") -> DataFrame:
    """``net = gross - turnover * commission``; ``net_value = exp(running sum)``, NULL on row 0."""
    keys = keys_of(keys)
    net = f"{prefix}net"
    df = df.withColumn(net, F.col(f"{prefix}gross") - F.col(f"{prefix}turnover") * F.lit(commission))
    first = F.col("_i") == 0
    return df.withColumn(f"{prefix}net_value", F.when(~first, F.exp(F.sum(net).over(running(keys)))))


def buy_hold_curve(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, ret: str = "return_b1d") -> DataFrame:
    """Drop each series' first row, then ``longhold_val = exp(running sum of return)``."""
    keys = keys_of(keys)
    df = with_series_index(df, keys)
    return df.withColumn("longhold_val", F.exp(F.sum(F.when(F.col("_i") > 0, F.col(ret))).over(
        running(keys)))).filter(F.col("_i") > 0)
