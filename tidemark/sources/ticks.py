"""Trade ticks from a consolidated feed, aggregated into OHLCV bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bucket widths in microseconds; buckets are aligned to the UTC epoch, so they
# are UTC days and hours whatever the session time zone is.
_UNITS = {"1 day": 86_400_000_000, "day": 86_400_000_000, "1 hour": 3_600_000_000,
          "hour": 3_600_000_000, "1 minute": 60_000_000, "minute": 60_000_000}


def counted_trades(ticks: DataFrame, interval: str = "1 day") -> DataFrame:
    """One row per trade with its bucket: of rows sharing a ``tick_id``, the one received first, whole
    (then the smallest symbol, trade time, price and quantity). ``late`` trades were received only
    after their bucket had ended."""
    unit = _UNITS.get(interval.strip().lower())
    if unit is None:
        raise ValueError(f"unsupported interval {interval!r}")
    t = (ticks.filter(F.col("price").isNotNull() & F.col("qty").isNotNull())
         .groupBy("tick_id").agg(F.min(F.struct("recv_ts", "symbol", "trade_ts", "price", "qty")).alias("r")))
    start = F.floor(F.unix_micros("trade_ts") / F.lit(unit)) * F.lit(unit)
    return t.select("tick_id", "r.*").withColumns({
        "bucket_start": F.timestamp_micros(start), "late": F.unix_micros("recv_ts") >= start + F.lit(unit)})


def ticks_to_bars(ticks: DataFrame, interval: str = "1 day") -> DataFrame:
    """OHLCV bars per ``(symbol, bucket_start)`` from trade prints.

    * Rows sharing a ``tick_id`` are one trade (resends): the row received first counts,
      whole (then the smallest symbol, trade time, price and quantity).
    * Ticks without a price or quantity are left out; every venue and sale
      condition counts.
    * Buckets are UTC calendar days (or clock hours) of ``trade_ts``, so late
      arrivals land in the bucket of their trade time.
    * ``open``/``close`` are the prices of the smallest/largest
      ``(trade_ts, tick_id)``; ``trades`` counts distinct tick ids.

    Plan: the resend merge aggregates on ``tick_id`` (an
    almost unique key, so no skew), and the bar aggregation is partial
    (map-side) on ``(symbol, bucket)``, so a symbol holding a large share of
    all ticks only adds rows to the map side, never one giant reducer.
    """
    trades = counted_trades(ticks, interval)
    order = F.struct("trade_ts", "tick_id")
    return (trades.groupBy("symbol", "bucket_start").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.sum("qty").cast("long").alias("volume"), F.count(F.lit(1)).alias("trades")))


def bar_revisions(ticks: DataFrame, interval: str = "1 day") -> DataFrame:
    """Each bar of :func:`ticks_to_bars` beside what was known of it when its bucket ended.

    The known bar leaves out late trades; if all are late, its prices are NULL and its volume is 0.
    A backtest that trades on the final bar looks ahead wherever the two differ.
    """
    order, price = F.struct("trade_ts", "tick_id"), F.col("price")
    on_time = lambda x: F.when(~F.col("late"), x)
    return counted_trades(ticks, interval).groupBy("symbol", "bucket_start").agg(
        F.min_by(price, order).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, order).alias("close"), F.sum("qty").cast("long").alias("volume"),
        F.min_by(price, on_time(order)).alias("known_open"), F.max(on_time(price)).alias("known_high"),
        F.min(on_time(price)).alias("known_low"), F.max_by(price, on_time(order)).alias("known_close"),
        F.coalesce(F.sum(on_time(F.col("qty"))), F.lit(0)).cast("long").alias("known_volume"),
        F.count_if("late").alias("late_trades"), F.max("recv_ts").alias("complete_ts"))


def write_tick_bars(bars: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store tick bars as Parquet partitioned by symbol."""
    bars.write.mode(mode).partitionBy("symbol").parquet(path)
