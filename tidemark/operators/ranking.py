"""Ranking of feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_features(importances: DataFrame, k: int = 40, score: str = "importance",
                  group: list[str] | None = None) -> DataFrame:
    """Sort descending (ties by feature name), number from 1 and keep ranks 1..k."""
    w = Window.partitionBy(*(group or [])).orderBy(F.desc(score), F.asc("feature"))
    return importances.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
