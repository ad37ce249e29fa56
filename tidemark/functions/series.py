"""Window helpers for per-series (symbol, and later model/role/strategy) work.

Every series is ordered by ``date``.  :func:`with_series_index` numbers the rows
(``_i``, 0-based) and cuts them into fixed blocks (``_blk``, ``_j``) that the
recurrence scans use.  After that, every window is ordered by ``(_blk, date)``:
because ``_blk`` grows with ``date`` this is the same row order, and all later
window nodes share one sort instead of re-sorting per operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POS = "_i"
BLK = "_blk"
OFF = "_j"

# Rows per scan block.  q ** -(BLOCK - 1) stays below e**500 for every
# smoothing factor q >= exp(-500 / 1023) ~ 0.613 (all spans of 3 or more).
BLOCK = 1024


def keys_of(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def ordered(keys: Sequence[str], order: str = "date") -> WindowSpec:
    """Rows of one series in time order (shares the sort of the block layout)."""
    return Window.partitionBy(*keys).orderBy(BLK, order)


def trailing(keys: Sequence[str], n: int, order: str = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return ordered(keys, order).rowsBetween(-(n - 1), 0)


def running(keys: Sequence[str], order: str = "date") -> WindowSpec:
    """All rows up to and including the current one."""
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(keys: Sequence[str]) -> WindowSpec:
    """All rows of the series."""
    return Window.partitionBy(*keys)


def with_series_index(df: DataFrame, keys: Sequence[str], order: str = "date") -> DataFrame:
    """Add ``_i`` (0-based row position per series) and its block layout.

    A no-op when the frame already carries the index.
    """
    if POS in df.columns:
        return df
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn(POS, F.row_number().over(w) - 1)
              .withColumns({BLK: F.floor(F.col(POS) / F.lit(BLOCK)).cast("long"),
                            OFF: (F.col(POS) % F.lit(BLOCK)).cast("long")}))


def full(agg: Column, x: Column, n: int, keys: Sequence[str], order: str = "date") -> Column:
    """``agg`` over the trailing ``n`` rows, NULL unless all ``n`` values of ``x`` exist."""
    w = trailing(keys, n, order)
    return F.when(F.count(x).over(w) == n, agg.over(w))


def drop_internal(df: DataFrame) -> DataFrame:
    """Drop helper columns (leading underscore)."""
    return df.drop(*[c for c in df.columns if c.startswith("_")])
