"""Checks of whether scores can be traded: returns by score, threshold pairs, shifted signals, portfolios."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.series import keys_of, ordered, with_series_index
from tidemark.operators.evaluate import score_range

SCORE_KEYS = ("model", "symbol", "role")
SHIFT_BLOCK = 1 << 14


def score_positions(scored: DataFrame, keys: Sequence[str], order: Sequence[str],
                    score: str = "pred_up_proba") -> DataFrame:
    """``scored`` with ``_at``, the 0-based position in its group by score and then ``order``, and ``_n`` rows.

    Rows are sorted within ranges of scores, side by side; one row per range tells how many come
    before it, so no task sorts a whole group.
    """
    keys = keys_of(keys)
    ranged = scored.withColumn("_r", score_range(score))
    whole = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "_r").agg(F.count(F.lit(1)).alias("_c")).select(
        *keys, "_r", (F.sum("_c").over(whole.orderBy("_r")) - F.col("_c")).alias("_before"),
        F.sum("_c").over(whole).alias("_n"))
    own = F.row_number().over(Window.partitionBy(*keys, "_r").orderBy(score, *order)) - 1
    return ranged.withColumn("_own", own).join(ranges, [*keys, "_r"]).withColumn(
        "_at", F.col("_before") + F.col("_own")).drop("_own", "_before", "_r")


def score_return_profile(scored: DataFrame, keys: Sequence[str] = ("model", "role"), parts: int = 10,
                         score: str = "pred_up_proba") -> DataFrame:
    """Per tenth of a group's sorted scores: score range, share of rising next bars and mean next return.

    ``scored`` has close, forward_move and forward_change of each scored bar. Rows without a label
    are left out; a close of 0 has no return. Tenths of one group differ by at most one row.
    """
    keys = keys_of(keys)
    placed = score_positions(scored.where(F.col("forward_move").isNotNull()), keys, ("symbol", "date"), score)
    change = F.col("forward_change") / F.nullif(F.col("close"), F.lit(0.0))
    return placed.withColumn("tenth", (F.expr(f"{parts} * _at div _n") + 1).cast("int")).groupBy(*keys, "tenth").agg(
        F.count(F.lit(1)).alias("rows"), F.min(score).alias("min_score"), F.max(score).alias("max_score"),
        F.avg(score).alias("mean_score"), F.avg("forward_move").alias("up_rate"), F.avg(change).alias("mean_return"))


def portfolio_returns(net: DataFrame, keys: Sequence[str] = ("model", "role")) -> DataFrame:
    """Daily result of holding all symbols of a group at equal weights by their signals, or all of them long.

    ``net`` has held, net and return_b1d of each symbol and date. A symbol's first row, where nothing
    is held yet, is left out. Drawdown is measured from the highest value so far, the starting 1 included.
    """
    keys = keys_of(keys)
    daily = net.where(F.col("held").isNotNull()).groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(F.col("held") == 1).alias("longs"),
        F.count_if(F.col("held") == -1).alias("shorts"), F.avg(F.exp("net") - 1).alias("daily_return"),
        F.avg(F.exp("return_b1d") - 1).alias("hold_return"))
    so_far = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    grown = daily.withColumns({"value": F.product(1 + F.col("daily_return")).over(so_far),
                               "hold_value": F.product(1 + F.col("hold_return")).over(so_far)})
    return grown.withColumn("drawdown", 1 - F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(so_far)))


def threshold_results(scored: DataFrame, cuts: Sequence[float], commission: float = 0.002,
                      keys: Sequence[str] = SCORE_KEYS, score: str = "pred_up_proba") -> DataFrame:
    """Mean net return per model and role of every pair of thresholds ``down <= up`` from ``cuts``.

    All pairs are summed in one pass over the series. ``hold`` is the mean return of holding and
    ``symbols`` the number of series; those of a single row are left out.
    """
    keys = keys_of(keys)
    pairs = [(down, up) for down in cuts for up in cuts if down <= up]
    df = with_series_index(scored, keys)
    df = df.withColumns({"_p1": F.lag(score, 1).over(ordered(keys)), "_p2": F.lag(score, 2).over(ordered(keys))})

    def side(p: str, pair: tuple[float, float]) -> Column:
        return F.when(F.col(p) >= pair[1], 1).when(F.col(p) <= pair[0], -1).otherwise(0)

    def net(pair: tuple[float, float]) -> Column:
        traded = F.when(F.col("_i") > 1, F.abs(side("_p1", pair) - side("_p2", pair))).otherwise(0)
        return side("_p1", pair) * F.col("return_b1d") - traded * F.lit(commission)

    totals = df.where(F.col("_i") > 0).groupBy(*keys).agg(
        F.sum("return_b1d").alias("_hold"), *(F.sum(net(pair)).alias(f"_t{k}") for k, pair in enumerate(pairs)))
    means = totals.groupBy("model", "role").agg(
        F.avg("_hold").alias("hold"), F.count(F.lit(1)).alias("symbols"),
        F.array(*(F.struct(F.lit(down).alias("down"), F.lit(up).alias("up"), F.avg(f"_t{k}").alias("net"))
                  for k, (down, up) in enumerate(pairs))).alias("_pairs"))
    return means.select("model", "role", "hold", "symbols", F.inline("_pairs"))


def best_thresholds(results: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per model, the pair that earned most on val, and what it earned on test.

    Among pairs within ``tolerance`` of the best, the smallest down and then the smallest up is taken.
    """
    val = results.where("role = 'val'").withColumn("_best", F.max("net").over(Window.partitionBy("model")))
    chosen = val.where(F.col("net") >= F.col("_best") - tolerance).groupBy("model").agg(
        F.min(F.struct("down", "up", F.col("net").alias("val_net"))).alias("_c")).select("model", "_c.*")
    test = results.where("role = 'test'").select("model", "down", "up", F.col("net").alias("test_net"),
                                                 F.col("hold").alias("test_hold"), F.col("symbols").alias("test_symbols"))
    return chosen.join(test, ["model", "down", "up"], "left").select(
        "model", "down", "up", "val_net", "test_net", "test_hold",
        F.coalesce("test_symbols", F.lit(0)).alias("test_symbols"))


def _shifted_totals(pair: pd.DataFrame, keys: list[str], block: int) -> Iterator[tuple]:
    """What one block of signals earns on one block of returns, by the shift between them."""
    s, r = (np.asarray(pair[name].iloc[0], float) for name in ("signals", "returns"))
    n, first = int(pair["rows"].iloc[0]), int(pair["at_signal"].iloc[0] - pair["at_return"].iloc[0]) * block + 1
    size = 1 << int(len(s) + len(r) - 1).bit_length()
    lagged = np.fft.irfft(np.fft.rfft(s, size) * np.conj(np.fft.rfft(r, size)), size)
    # Entry d of `lagged` is the sum of s[i + d] * r[i]; negative d are at its end.
    d = np.arange(1 - len(r), len(s))
    shift = (d + first) % n
    total = np.bincount(shift // block * block, minlength=1)
    for start in np.flatnonzero(total):
        here = shift // block * block == start
        out = np.bincount(shift[here] - start, lagged[d[here]], min(block, n - start))
        yield (*(pair[k].iloc[0] for k in keys), n, int(start), out.tolist())


def timing_significance(scored: DataFrame, keys: Sequence[str] = SCORE_KEYS, block: int = SHIFT_BLOCK) -> DataFrame:
    """Does the timing of signals beat chance? Their return against that of the same signals at every other shift.

    ``scored`` has signal and return_b1d by date; each signal earns the next row's return. Series are
    cut into blocks, each pair of blocks is correlated on its own, and the results are added per shift,
    so a task holds two blocks however long the series is. Series of a single row are left out.
    """
    keys = keys_of(keys)
    df = with_series_index(scored.select(*keys, "date", "signal", "return_b1d"), keys)
    df = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where("_n > 1")
    earned = F.when(F.col("_i") > 0, F.coalesce("return_b1d", F.lit(0.0))).otherwise(0.0)
    blocks = df.groupBy(*keys, F.col("_n").alias("rows"), F.floor(F.col("_i") / block).alias("_b")).agg(
        F.array_sort(F.collect_list(F.struct("_i", F.coalesce("signal", F.lit(0)).alias("s"), earned.alias("r")))).alias("_v"))
    signals = blocks.select(*keys, F.col("_b").alias("at_signal"), F.col("_v.s").alias("signals"))
    returns = blocks.select(*keys, "rows", F.col("_b").alias("at_return"), F.col("_v.r").alias("returns"))
    fields = ", ".join(f"`{k}` {scored.schema[k].dataType.simpleString()}" for k in keys)

    def correlate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(len(batch)):
                yield pd.DataFrame(list(_shifted_totals(batch.iloc[k:k + 1], keys, block)),
                                   columns=[*keys, "rows", "start", "totals"])

    parts = returns.join(signals, keys).mapInPandas(correlate, f"{fields}, rows bigint, start bigint, totals array<double>")
    totals = parts.select(*keys, "rows", "start", F.posexplode("totals").alias("k", "total")).groupBy(
        *keys, "rows", (F.col("start") + F.col("k")).alias("shift")).agg(F.sum("total").alias("total"))
    actual = totals.where("shift = 0").select(*keys, F.col("total").alias("gross_total"))
    other = F.col("shift") > 0
    return totals.join(actual, keys).groupBy(*keys, "rows", "gross_total").agg(
        F.avg(F.when(other, F.col("total"))).alias("chance_total"),
        ((1 + F.count_if(other & (F.col("total") >= F.col("gross_total") - 1e-9))) / F.col("rows")).alias("p_value")) \
        .select(*keys, "rows", "gross_total", "chance_total", "p_value")


def next_orders(sized: DataFrame, lots: DataFrame, keys: Sequence[str] = SCORE_KEYS) -> DataFrame:
    """What to close and open at the next open after each series' latest bar.

    ``sized`` has signal and size of every bar, ``lots`` the ledger of ATR-sized lots made from it.
    An opposite signal with a size closes all open lots. Series without any order stay in the sheet.
    """
    keys = keys_of(keys)
    columns = ("date", "close", "pred_up_proba", "signal", "size")
    latest = sized.groupBy(*keys).agg(F.max_by(F.struct(*columns), "date").alias("_l")).select(*keys, "_l.*")
    held = lots.where("exit_reason = 'end'").groupBy(*keys).agg(F.sum(F.col("side") * F.col("units")).alias("held_units"))
    against = (F.col("signal") * F.col("held_units") < 0) & (F.col("size") > 0)
    return latest.join(held, keys, "left").fillna(0.0, ["held_units"]).withColumns({
        "close_units": F.when(against, -F.col("held_units")).otherwise(0.0),
        "open_units": F.coalesce(F.col("signal") * F.col("size"), F.lit(0)).cast("double")}).withColumn(
        "target_units", F.col("held_units") + F.col("close_units") + F.col("open_units"))
