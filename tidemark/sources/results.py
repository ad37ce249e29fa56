"""Backtest result files: one ``(name, value)`` cell per metric, one file per
``SYMBOL_role_strategy_result.csv``, possibly written by several runs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

# Names of the 27 performance metrics in report order.
METRIC_NAMES = [
    "Start", "End", "Duration", "Exposure Time [%]", "Equity Final [$]", "Equity Peak [$]",
    "Return [%]", "Buy & Hold Return [%]", "Return (Ann.) [%]", "Volatility (Ann.) [%]",
    "Sharpe Ratio", "Sortino Ratio", "Calmar Ratio", "Max. Drawdown [%]", "Avg. Drawdown [%]",
    "Max. Drawdown Duration", "Avg. Drawdown Duration", "# Trades", "Win Rate [%]",
    "Best Trade [%]", "Worst Trade [%]", "Avg. Trade [%]", "Max. Trade Duration",
    "Avg. Trade Duration", "Profit Factor", "Expectancy [%]", "SQN"]

# The numeric metrics compared across strategies.
COMPARED_METRICS = [
    "Sharpe Ratio", "Max. Drawdown [%]", "Win Rate [%]", "Profit Factor", "SQN",
    "Return (Ann.) [%]", "Max. Drawdown Duration", "Volatility (Ann.) [%]", "Sortino Ratio",
    "Calmar Ratio", "Best Trade [%]", "Worst Trade [%]"]


def read_result_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read result CSV files (``name,value`` rows) into the cell layout; the file
    name comes from the file metadata and the run time from its modification time."""
    raw = (spark.read.schema("name string, value string").option("header", True)
           .option("multiLine", True).csv(path))
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("run_ts"), "name", "value")


def parse_file_name(file_name: Column) -> tuple[Column, Column, Column]:
    """``SYMBOL_role_strategy_result.csv`` -> (symbol, role, strategy)."""
    symbol = F.substring_index(file_name, "_", 1)
    after1 = F.substr(file_name, F.length(symbol) + 2)
    role = F.substring_index(after1, "_", 1)
    after2 = F.substr(after1, F.length(role) + 2)
    strategy = F.regexp_replace(after2, r"_result\.csv$", "")
    return symbol, role, strategy


def with_parsed_names(cells: DataFrame) -> DataFrame:
    symbol, role, strategy = parse_file_name(F.col("file_name"))
    return cells.withColumns({"symbol": symbol, "role": role, "strategy": strategy})


def latest_runs(cells: DataFrame, overwrite: bool = False) -> DataFrame:
    """Cells of each file's latest run only; with ``overwrite`` only the files
    written by the latest run overall."""
    w = Window.partitionBy("file_name")
    latest = cells.withColumn("_last", F.max("run_ts").over(w)).filter(F.col("run_ts") == F.col("_last"))
    if overwrite:
        top = cells.agg(F.max("run_ts").alias("_top"))
        latest = latest.join(F.broadcast(top), F.col("run_ts") == F.col("_top")).drop("_top")
    return latest.drop("_last")


def replace_experiments(spark: SparkSession, new_cells: DataFrame, path: str) -> None:
    """Store result cells partitioned by file; a new run replaces the whole file's
    partition (dynamic partition overwrite), never single cells. A run older than
    the stored one of its file changes nothing."""
    latest = latest_runs(new_cells)
    try:
        known = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        stored = known.groupBy("file_name").agg(F.max("run_ts").alias("_stored"))
        # Materialised, as the write replaces partitions of the table that it was compared with.
        latest = cut_lineage(latest.join(stored, "file_name", "left").where(
            F.col("_stored").isNull() | (F.col("run_ts") >= F.col("_stored"))).drop("_stored"))
    latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)


def metric_number(value: Column) -> tuple[Column, Column]:
    """(parsed, keep): the text before 'days' (if any), trimmed, read as a number;
    'nan' gives NULL but is kept, anything else that is not a number is dropped."""
    head = F.trim(F.when(F.instr(value, "days") > 0, F.substring_index(value, "days", 1)).otherwise(value))
    num = head.try_cast("double")
    is_nan = F.lower(head) == "nan"
    keep = num.isNotNull() | is_nan
    return F.when(is_nan | F.isnan(num), F.lit(None).cast("double")).otherwise(num), keep
