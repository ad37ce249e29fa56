"""Meeting every two rows of a key without holding a large key in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

ROWS_PER_PART = 2048
POOL_ROWS = 16384


def meet(rows: DataFrame, key: str, row_id: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """`rows` with columns `part`, `low` and `high`, so that (key, low, high) is a bounded group.

    A key with more than `rows_per_part` rows is cut into parts, and every two parts form a group.
    Two rows of one part meet as a pair to compare in the group where low = high, two rows of
    different parts in the group of their two parts: once in either case.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / rows_per_part).alias("parts"))
    cut = rows.join(sizes, key).withColumn("part", F.pmod(F.xxhash64(row_id), F.col("parts")))
    with_other = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return with_other.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}) \
        .drop("parts", "other")


def in_pools(rows: DataFrame, key: str, row_id: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The groups of `meet`, with small ones put together under a `pool` of bounded size."""
    rows = cut_lineage(meet(rows, key, row_id, rows_per_part))
    pools = rows.count() // POOL_ROWS + 1
    return rows.withColumn("pool", F.pmod(F.xxhash64(key, "low", "high"), F.lit(pools)))


def groups_of(pool: pa.Table, key: str) -> Iterator[pa.Table]:
    """The groups of `meet` that a pool holds."""
    pool = pool.sort_by([(key, "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
    names = [pool[x].to_numpy() for x in (key, "low", "high")]
    new = sum(x[1:] != x[:-1] for x in names) > 0
    cuts = np.r_[0, np.flatnonzero(new) + 1, pool.num_rows]
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        yield pool.slice(first, last - first)


def pair_here(group: pa.Table) -> np.ndarray:
    """Matrix of which two rows of a group are a pair to compare in it."""
    part = group["part"].to_numpy()
    if group["low"][0].as_py() == group["high"][0].as_py():
        return ~np.eye(len(part), dtype=bool)
    return part[:, None] != part[None, :]


def least_reached(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches through a matrix of links, its own included."""
    least, before = ids, None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(before, np.where(near, before, np.iinfo(np.int64).max).min(1))
    return least
