"""Model scores as written by a scoring stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.vendor import symbol_from_file

SCORE_KEYS = ["model", "symbol", "role"]


def clean_scores(model_scores: DataFrame) -> DataFrame:
    """One score per ``(model, symbol, role, date)``: symbol from the series file
    name, exact repeats once (the smallest ``src_file`` wins if two files name
    the same symbol).  Hash-partitioned by ``(model, symbol, role)`` so the
    per-series windows downstream need no further exchange."""
    df = model_scores.withColumn("symbol", symbol_from_file(F.col("src_file")))
    return (df.repartition(*SCORE_KEYS)
            .groupBy(*SCORE_KEYS, F.col("bar_date").alias("date"))
            .agg(F.min_by("pred_up_proba", F.col("src_file")).alias("pred_up_proba")))
