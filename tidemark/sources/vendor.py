"""Vendor daily bars: ingest, quarantine, coverage report and storage.

Vendors deliver one file per series; the symbol lives only in the file name
(``ABC.csv``, ``abc.csv`` or ``^abc.csv``).  Ingest turns all files into one
bars table keyed by ``(symbol, date)`` with the adjusted close as ``close``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "adj_close", "volume"]

VENDOR_CSV_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Adj Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])


def symbol_from_file(src_file: Column) -> Column:
    """Upper-cased file name without a trailing ``.csv`` (any case) and one leading ``^``."""
    stem = F.regexp_replace(src_file, r"(?i)\.csv$", "")
    return F.upper(F.regexp_replace(stem, r"^\^", ""))


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files (``Date, Open, High, Low, Close, Adj Close, Volume``)
    with an explicit schema into the ``vendor_bars`` layout; ``src_file`` comes from
    the file metadata, so no schema inference pass runs over the data."""
    raw = spark.read.schema(VENDOR_CSV_SCHEMA).option("header", True).csv(path)
    return raw.select(
        F.col("_metadata.file_name").alias("src_file"),
        F.col("Date").alias("bar_date"),
        F.col("Open").alias("open"), F.col("High").alias("high"),
        F.col("Low").alias("low"), F.col("Close").alias("close"),
        F.col("Adj Close").alias("adj_close"), F.col("Volume").alias("volume"),
    )


def _complete() -> Column:
    return (F.col("open").isNotNull() & F.col("high").isNotNull()
            & F.col("low").isNotNull() & F.col("adj_close").isNotNull()
            & F.col("volume").isNotNull())


def _scope(df: DataFrame, symbols, start, end) -> DataFrame:
    if start is not None:
        df = df.filter(F.col("bar_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("bar_date") < F.lit(end).cast("date"))
    df = df.withColumn("symbol", symbol_from_file(F.col("src_file")))
    if symbols is not None:
        df = df.filter(F.col("symbol").isin([s.upper().lstrip("^") for s in symbols]))
    return df


def quarantine_rows(vendor_bars: DataFrame, symbols=None, start=None, end=None) -> DataFrame:
    """Rows left out of the bars table because a price or the volume is missing."""
    df = _scope(vendor_bars, symbols, start, end)
    return df.filter(~_complete()).select(
        "src_file", "bar_date", "symbol", *[c for c in ["open", "high", "low", "close", "adj_close", "volume"]])


def ingest_bars(vendor_bars: DataFrame, symbols=None, start=None, end=None, tasks: int | None = None) -> DataFrame:
    """One clean bar per ``(symbol, date)``.

    * ``close`` is the adjusted close; the unadjusted close is dropped.
    * Rows with a missing price or volume are left out (see :func:`quarantine_rows`).
    * Exact repeats count once; when two files give the same symbol and date
      the row of the smallest ``src_file`` wins.
    * ``start`` is inclusive, ``end`` exclusive; both filters reach the scan.

    The result is hash-partitioned by ``symbol`` so every per-symbol window
    downstream runs without another exchange.  ``tasks`` sets the number of
    partitions; without it Spark chooses one by the size of the bars alone.
    """
    df = _scope(vendor_bars, symbols, start, end).filter(_complete())
    best = F.min_by(
        F.struct("open", "high", "low", "adj_close", "volume"), F.col("src_file"))
    return ((df.repartition(tasks, "symbol") if tasks else df.repartition("symbol"))
            .groupBy("symbol", F.col("bar_date").alias("date"))
            .agg(best.alias("b"))
            .select("symbol", "date",
                    F.col("b.open").alias("open"), F.col("b.high").alias("high"),
                    F.col("b.low").alias("low"), F.col("b.adj_close").alias("close"),
                    F.col("b.volume").alias("volume")))


def bar_coverage(bars: DataFrame) -> DataFrame:
    """First date, last date and number of bars per symbol."""
    return bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))


def write_bars(bars: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store bars as Parquet partitioned by symbol (pruned reads per symbol)."""
    bars.write.mode(mode).partitionBy("symbol").parquet(path)


def read_bars(spark: SparkSession, path: str, symbols=None) -> DataFrame:
    df = spark.read.parquet(path)
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(list(symbols)))
    return df.select(*[f.name for f in BARS_SCHEMA.fields])
