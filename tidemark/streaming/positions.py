"""Streaming crossover signals and held positions, per symbol, as bars arrive.

Vendor bar files are read as a file stream and cleaned like the batch
ingest.  Per symbol, a state keeps the last ``long_win`` closes, the
previous moving averages, the held position and the last processed date.
Every symbol has a watermark of its own: its newest date seen, less the delay.
Bars are buffered in the state until it reaches them, then processed in date
order, so late files within the delay still land in order, and a symbol that
arrives after others loses nothing; bars older than the symbol's last
processed date are dropped.  State and progress live in the checkpoint folder, so a restarted
query resumes with no row lost or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.sources.vendor import symbol_from_file

VENDOR_BARS_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()), T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()), T.StructField("volume", T.LongType())])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("signal", T.IntegerType()), T.StructField("position", T.IntegerType())])

STATE_SCHEMA = T.StructType([
    T.StructField("buf_ms", T.ArrayType(T.LongType())),
    T.StructField("buf_file", T.ArrayType(T.StringType())),
    T.StructField("buf_close", T.ArrayType(T.DoubleType())),
    T.StructField("last_ms", T.LongType()),
    T.StructField("newest_ms", T.LongType()),
    T.StructField("closes", T.ArrayType(T.DoubleType())),
    T.StructField("prev_short", T.DoubleType()),
    T.StructField("prev_long", T.DoubleType()),
    T.StructField("position", T.IntegerType())])

_DAY_MS = 86_400_000


def stream_path(path: str) -> str:
    """File stream sources need a folder or a glob; a single file is read as a one-file glob."""
    if os.path.isfile(path):
        head, name = os.path.split(path)
        return os.path.join(head, name[:-1] + f"[{name[-1]}]")
    return path


def clean_bar_stream(raw: DataFrame) -> DataFrame:
    """Symbol from the file name, adjusted close as close, incomplete rows left out."""
    ok = (F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
          & F.col("adj_close").isNotNull() & F.col("volume").isNotNull())
    return raw.filter(ok).select(
        symbol_from_file(F.col("src_file")).alias("symbol"), "src_file",
        F.unix_date("bar_date").cast("long").alias("day"), F.col("adj_close").alias("close"))


def _mean(xs) -> float:
    total = 0.0
    for x in xs:
        total += x
    return total / len(xs)


def crossover_state_fn(short_win: int, long_win: int, delay_days: int = 0):
    """State function: buffer, then process bars up to the watermark in date order."""

    def step(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        symbol = key[0]
        if state.exists:
            (buf_ms, buf_file, buf_close, last_ms, newest, closes, prev_s, prev_l, position) = state.get
            buf_ms, buf_file, buf_close = list(buf_ms), list(buf_file), list(buf_close)
            closes = list(closes)
        else:
            buf_ms, buf_file, buf_close, last_ms, newest, closes = [], [], [], None, None, []
            prev_s = prev_l = None
            position = 0
        for pdf in frames:
            ms = (pdf["day"].astype("int64") * _DAY_MS).tolist()
            for m, f, c in zip(ms, pdf["src_file"].tolist(), pdf["close"].tolist()):
                if last_ms is not None and m <= last_ms:
                    continue
                newest = m if newest is None else max(newest, m)
                buf_ms.append(int(m))
                buf_file.append(f)
                buf_close.append(float(c))
        watermark = -1 << 62 if newest is None else newest - delay_days * _DAY_MS
        best: dict[int, tuple[str, float]] = {}
        keep = []
        for m, f, c in zip(buf_ms, buf_file, buf_close):
            if m <= watermark:
                if m not in best or f < best[m][0]:
                    best[m] = (f, c)
            else:
                keep.append((m, f, c))
        out = []
        for m in sorted(best):
            closes.append(best[m][1])
            closes = closes[-long_win:]
            s = _mean(closes[-short_win:]) if len(closes) >= short_win else None
            l = _mean(closes) if len(closes) >= long_win else None
            sig = 0
            if None not in (s, l, prev_s, prev_l):
                if prev_s < prev_l and s > l:
                    sig = 1
                elif prev_s > prev_l and s < l:
                    sig = -1
            if sig != 0:
                position = sig
            prev_s, prev_l = s, l
            last_ms = m
            out.append((symbol, (pd.Timestamp(0) + pd.Timedelta(milliseconds=m)).date(), sig, position))
        buf_ms = [k[0] for k in keep]
        buf_file = [k[1] for k in keep]
        buf_close = [k[2] for k in keep]
        state.update((buf_ms, buf_file, buf_close, last_ms, newest, closes, prev_s, prev_l, position))
        if out:
            yield pd.DataFrame(out, columns=["symbol", "date", "signal", "position"])

    return step


def position_stream(bars: DataFrame, short_win: int = 10, long_win: int = 20,
                    delay_days: int = 0) -> DataFrame:
    """Streaming ``(symbol, date, signal, position)`` rows from a cleaned bar stream."""
    return bars.groupBy("symbol").applyInPandasWithState(
        crossover_state_fn(short_win, long_win, delay_days), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def run_position_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        short_win: int = 10, long_win: int = 20, delay_days: int = 0,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every bar file available now into the Parquet sink and stop.

    Running it again with the same checkpoint only processes new files.
    """
    reader = spark.readStream.schema(VENDOR_BARS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(stream_path(source))
    q = (position_stream(clean_bar_stream(raw), short_win, long_win, delay_days).writeStream
         .format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(sink))
    q.awaitTermination()
