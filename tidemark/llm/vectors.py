"""Vectors of a table that can be computed with, and their form in Python tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite components; never null."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def finite_vectors(embeddings: DataFrame, keep: Column | None = None) -> DataFrame:
    """vec_id, label and `vector` of rows whose vector is finite, not empty and passes `keep`.

    Vectors can only be computed with together if they have one length: the commonest one, the
    larger of two as common, stays.
    """
    if "label" not in embeddings.columns:
        embeddings = embeddings.withColumn("label", F.lit(None).cast("int"))
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector")) \
        .where(is_finite(F.col("vector")) & (F.size("vector") > 0))
    if keep is not None:
        rows = rows.where(keep)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (size["size"] if size else 0))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A column of lists of one length as rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(flat), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as a column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
