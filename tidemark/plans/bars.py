"""Jobs over raw bar and tick inputs: ingest, coverage and tick aggregation.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import tasks_for
from tidemark.sources import ticks as tick_src
from tidemark.sources import vendor
from tidemark.sources.tables import read_table


def load_bars(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None,
              bars_per_task: int | None = None) -> DataFrame:
    """Clean bars from the ``vendor_bars`` table (see :func:`vendor.ingest_bars`), with about
    ``bars_per_task`` of them in a partition if it is given, or an eighth while cores are idle."""
    bars = read_table(spark, data_dir, "vendor_bars")
    tasks = tasks_for(spark, bars.count(), bars_per_task) if bars_per_task else None
    return vendor.ingest_bars(bars, symbols, start, end, tasks)


def ingest_vendor_bars(spark: SparkSession, data_dir: str, symbols=None, start=None,
                       end=None) -> DataFrame:
    """One bar per symbol and date with the adjusted close as close."""
    return load_bars(spark, data_dir, symbols, start, end)


def bar_coverage_report(spark: SparkSession, data_dir: str, symbols=None, start=None,
                        end=None) -> DataFrame:
    """First date, last date and bar count per ingested symbol."""
    return vendor.bar_coverage(load_bars(spark, data_dir, symbols, start, end))


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str, symbols=None, start=None,
               end=None) -> DataFrame:
    """Full ingest step: write the bars table partitioned by symbol and the
    quarantined rows, and return the coverage report of what was written."""
    raw = read_table(spark, data_dir, "vendor_bars")
    vendor.write_bars(vendor.ingest_bars(raw, symbols, start, end), f"{out_dir}/bars")
    vendor.quarantine_rows(raw, symbols, start, end).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    return vendor.bar_coverage(vendor.read_bars(spark, f"{out_dir}/bars"))


def ticks_to_bars(spark: SparkSession, data_dir: str, interval: str = "1 day") -> DataFrame:
    """OHLCV bars per symbol and UTC day (or hour) from the trade ticks."""
    return tick_src.ticks_to_bars(read_table(spark, data_dir, "trade_ticks"), interval)


def bar_revisions(spark: SparkSession, data_dir: str, interval: str = "1 day") -> DataFrame:
    """Final bars beside the bars known when their day (or hour) ended, without trades reported late."""
    return tick_src.bar_revisions(read_table(spark, data_dir, "trade_ticks"), interval)


# DuckDB statements stating what the jobs above return, over the input tables
# registered as views under their own names.
BARS_SQL = """
SELECT symbol, bar_date AS date, arg_min(open, src_file) AS open, arg_min(high, src_file) AS high,
       arg_min(low, src_file) AS low, arg_min(adj_close, src_file) AS close,
       arg_min(volume, src_file) AS volume
FROM (SELECT *, upper(regexp_replace(regexp_replace(src_file, '\\.[cC][sS][vV]$', ''), '^\\^', '')) AS symbol
      FROM vendor_bars
      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
        AND adj_close IS NOT NULL AND volume IS NOT NULL)
GROUP BY symbol, bar_date
"""

BAR_COVERAGE_SQL = f"""
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
FROM ({BARS_SQL}) GROUP BY symbol
"""

DAILY_TICK_BARS_SQL = """
WITH first_rows AS (
  SELECT tick_id, min(struct_pack(recv_ts := recv_ts, symbol := symbol, trade_ts := trade_ts,
                                  price := price, qty := qty)) AS r
  FROM trade_ticks WHERE price IS NOT NULL AND qty IS NOT NULL GROUP BY tick_id),
t AS (
  SELECT r.symbol AS symbol, tick_id, r.trade_ts AS trade_ts, r.price AS price, r.qty AS qty,
         date_trunc('day', r.trade_ts AT TIME ZONE 'UTC') AS bucket_start
  FROM first_rows)
SELECT symbol, bucket_start, arg_min(price, (trade_ts, tick_id)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (trade_ts, tick_id)) AS close,
       CAST(sum(qty) AS BIGINT) AS volume, count(*) AS trades
FROM t GROUP BY symbol, bucket_start
"""

BAR_REVISIONS_SQL = """
WITH first_rows AS (
  SELECT tick_id, min(struct_pack(recv_ts := recv_ts, symbol := symbol, trade_ts := trade_ts,
                                  price := price, qty := qty)) AS r
  FROM trade_ticks WHERE price IS NOT NULL AND qty IS NOT NULL GROUP BY tick_id),
t AS (
  SELECT r.symbol AS symbol, tick_id, r.trade_ts AS trade_ts, r.price AS price, r.qty AS qty, r.recv_ts AS recv_ts,
         date_trunc('day', r.trade_ts AT TIME ZONE 'UTC') AS bucket_start
  FROM first_rows),
k AS (SELECT *, recv_ts AT TIME ZONE 'UTC' >= bucket_start + INTERVAL 1 DAY AS late FROM t)
SELECT symbol, bucket_start, arg_min(price, (trade_ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ts, tick_id)) AS close, CAST(sum(qty) AS BIGINT) AS volume,
       arg_min(price, (trade_ts, tick_id)) FILTER (WHERE NOT late) AS known_open,
       max(price) FILTER (WHERE NOT late) AS known_high, min(price) FILTER (WHERE NOT late) AS known_low,
       arg_max(price, (trade_ts, tick_id)) FILTER (WHERE NOT late) AS known_close,
       CAST(coalesce(sum(qty) FILTER (WHERE NOT late), 0) AS BIGINT) AS known_volume,
       count(*) FILTER (WHERE late) AS late_trades, max(recv_ts) AS complete_ts
FROM k GROUP BY symbol, bucket_start
"""
