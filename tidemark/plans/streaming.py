"""Streaming jobs run to completion over the files available now."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_path
from tidemark.sources.tables import table_path
from tidemark.streaming.positions import run_position_stream


def stream_positions(spark: SparkSession, data_dir: str, short_win: int = 10,
                     long_win: int = 20) -> DataFrame:
    """Stream the vendor bar files through the per-symbol crossover state and
    return the emitted signals and positions."""
    run = scratch_path(spark, f"stream-positions-{uuid.uuid4().hex}")
    run_position_stream(spark, table_path(data_dir, "vendor_bars"), f"{run}/out", f"{run}/checkpoint",
                        short_win, long_win)
    return spark.read.parquet(f"{run}/out").select("symbol", "date", "signal", "position")
