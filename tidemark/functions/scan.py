"""First-order linear recurrences ``y[i] = q * y[i-1] + u[i]`` as window functions.

Exponential averages (EWMA, Wilder smoothing, MACD lines) are all of this
form.  Spark has no recursive window, but the closed form
``y[i] = sum_k q**(i-k) * u[k]`` can be evaluated exactly in blocks:

* inside a block, ``local = q**j * running_sum(u * q**-j)`` (``j`` = offset in
  the block; ``q**-j`` stays finite because blocks are short);
* the value carried into block ``b`` is ``sum_m Q**(m-1) * E[b-m]`` with
  ``E`` the block-end locals and ``Q = q**B``; terms with ``Q**(m-1)``
  below the smallest double vanish, so a bounded range frame over the last
  ``K`` blocks is exact in double precision;
* ``y = local + q**(j+1) * carry``.

Everything stays in JVM window operators sharing one partitioning and one
sort; no series is ever collected into memory, so arbitrarily long series
spill like any other window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.series import BLK, BLOCK, OFF, POS

_EXP_LIMIT = 500.0      # largest exponent used for q ** -j inside a block
_UNDERFLOW = 760.0      # exp(-760) is below the smallest positive double


def block_size(q: float) -> int:
    """Largest power of two ``B`` with ``q ** -(B - 1) <= e**500``."""
    if not 0.0 < q < 1.0:
        raise ValueError(f"smoothing factor must lie in (0, 1), got {q}")
    limit = _EXP_LIMIT / -math.log(q) + 1
    b = 1
    while b * 2 <= limit:
        b *= 2
    return b


def carry_blocks(q: float, b: int) -> int:
    """Number of earlier blocks whose carry is still representable in a double."""
    return max(1, math.ceil(_UNDERFLOW / (b * -math.log(q))))


def _carry_step(current_block: Column, big_q: float):
    def step(acc: Column, s: Column) -> Column:
        return acc + F.pow(F.lit(big_q), current_block - 1 - s["b"]) * s["e"]
    return step


def add_linear_scans(df: DataFrame, keys: Sequence[str],
                     specs: Sequence[tuple[str, Column, float]],
                     order: str = "date") -> DataFrame:
    """Add one column per ``(name, u, q)`` holding ``y[i] = q*y[i-1] + u[i]``, ``y[-1] = 0``.

    ``df`` must carry the series index of
    :func:`tidemark.functions.series.with_series_index`; ``u`` must not be
    NULL (use 0 before a seed row).
    """
    keys = list(keys)
    out = df
    groups: dict[int, list[tuple[str, Column, float]]] = {}
    for name, u, q in specs:
        if q == 0.0:
            out = out.withColumn(name, u)
            continue
        groups.setdefault(min(BLOCK, block_size(q)), []).append((name, u, q))
    for b, members in groups.items():
        if b == BLOCK:
            blk, off = F.col(BLK), F.col(OFF)
            blk_name = BLK
        else:
            blk_name = f"_blk{b}"
            out = out.withColumns({
                blk_name: F.floor(F.col(POS) / F.lit(b)).cast("long"),
                f"_j{b}": (F.col(POS) % F.lit(b)).cast("long")})
            blk, off = F.col(blk_name), F.col(f"_j{b}")
        w_local = (Window.partitionBy(*keys, blk_name).orderBy(order)
                   .rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumns({
            f"_loc_{name}": F.pow(F.lit(q), off)
            * F.sum(u * F.pow(F.lit(q), -off)).over(w_local)
            for name, u, q in members})
        carries = {}
        for name, _, q in members:
            k = carry_blocks(q, b)
            big_q = q ** b
            w_carry = (Window.partitionBy(*keys).orderBy(blk_name).rangeBetween(-k, -1))
            ends = F.collect_list(F.when(off == b - 1, F.struct(
                blk.alias("b"), F.col(f"_loc_{name}").alias("e")))).over(w_carry)
            carries[f"_car_{name}"] = F.aggregate(ends, F.lit(0.0), _carry_step(blk, big_q))
        out = out.withColumns(carries)
        out = out.withColumns({
            name: F.col(f"_loc_{name}") + F.pow(F.lit(q), off + 1) * F.col(f"_car_{name}")
            for name, _, q in members})
        out = out.drop(*[f"_loc_{n}" for n, _, _ in members],
                       *[f"_car_{n}" for n, _, _ in members])
    return out
