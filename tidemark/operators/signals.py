"""Trading signals and sizes from model scores and indicators.

Thresholds are given per role (``{"val": (down, up), "test": (down, up)}``)
and become literal map lookups, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.series import keys_of, ordered, running, trailing, with_series_index

DEFAULT_THRESHOLDS = {"val": (0.33, 0.37), "test": (0.32, 0.35)}
SCORE_KEYS = ("model", "symbol", "role")


def _lookup(thresholds: Mapping[str, tuple[float, float]], idx: int) -> Column:
    pairs = []
    for role, bounds in thresholds.items():
        pairs += [F.lit(role), F.lit(float(bounds[idx]))]
    return F.element_at(F.create_map(*pairs), F.col("role"))


def down_threshold(thresholds=DEFAULT_THRESHOLDS) -> Column:
    return _lookup(thresholds, 0)


def up_threshold(thresholds=DEFAULT_THRESHOLDS) -> Column:
    return _lookup(thresholds, 1)


def long_only_signal(df: DataFrame, thresholds=DEFAULT_THRESHOLDS, score: str = "pred_up_proba",
                     name: str = "signal") -> DataFrame:
    """1 when the score is strictly above the role's up threshold, else 0."""
    return df.withColumn(name, (F.col(score) > up_threshold(thresholds)).cast("int"))


def long_short_signal(df: DataFrame, thresholds=DEFAULT_THRESHOLDS, score: str = "pred_up_proba",
                      name: str = "signal") -> DataFrame:
    """1 when score >= up, else -1 when score <= down, else 0 (inclusive at both)."""
    p = F.col(score)
    return df.withColumn(name, F.when(p >= up_threshold(thresholds), 1)
                         .when(p <= down_threshold(thresholds), -1).otherwise(0).cast("int"))


def signal_strength(df: DataFrame, thresholds=DEFAULT_THRESHOLDS, scale: float = 1.0,
                    score: str = "pred_up_proba", signal: str = "signal") -> DataFrame:
    """``scale*p/up`` on a long signal, ``scale*down/p`` on a short one, else 0."""
    p, s = F.col(score), F.col(signal)
    return df.withColumn("strength", F.when(s == 1, F.lit(scale) * F.try_divide(p, up_threshold(thresholds)))
                         .when(s == -1, F.lit(scale) * F.try_divide(down_threshold(thresholds), p))
                         .otherwise(F.lit(0.0)))


# Strength by position of a score among [0, nine deciles, 1]: strongest in the
# tails, weakest around the median (positions 0..10).
DECILE_STRENGTHS = [1.2, 1.0, 0.8, 0.6, 0.4, 0.2, 0.2, 0.4, 0.6, 0.8, 1.0]


def decile_strength(scores: DataFrame, deciles: DataFrame, keys: Sequence[str] = SCORE_KEYS,
                    score: str = "pred_up_proba") -> DataFrame:
    """Strength from where a score falls among its own group's deciles.

    ``deciles`` holds one row per group and ``k`` (1..9) with ``value``.
    The nine values are gathered per group (nine numbers, a fixed size) and
    joined on the group keys; ``pos`` counts the bounds ``[0, d1..d9, 1]``
    strictly below the score.
    """
    keys = list(keys)
    bounds = (deciles.groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct("k", "value"))).alias("_d"))
              .select(*keys, F.concat(F.array(F.lit(0.0)),
                                      F.transform("_d", lambda s: s["value"]),
                                      F.array(F.lit(1.0))).alias("_bounds")))
    table = F.array(*[F.lit(v) for v in DECILE_STRENGTHS])
    p = F.col(score)
    pos = F.size(F.filter("_bounds", lambda b: b < p))
    return (scores.join(bounds, keys, "left")
            .withColumn("strength", F.when(pos <= 10, F.element_at(table, pos + 1)))
            .drop("_bounds"))


def hold_position(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, signal: str = "signal",
                  name: str = "position") -> DataFrame:
    """Stop and reverse: the latest non-zero signal so far, 0 before the first."""
    keys = keys_of(keys)
    df = with_series_index(df, keys)
    last_nz = F.last(F.nullif(F.col(signal), F.lit(0)), ignorenulls=True).over(running(keys))
    return df.withColumn(name, F.coalesce(last_nz, F.lit(0)).cast("int"))


def atr_position_size(df: DataFrame, cash: float = 1_000_000.0, risk_ratio: float = 0.03,
                      n_atr: float = 3.0, adjust: bool = False, signal: str = "signal",
                      atr: str = "atr", strength: str = "strength") -> DataFrame:
    """Lot size ``floor(strength*cash*risk_ratio/(n_atr*atr))`` where a signal fires.

    ``cash`` is the initial cash: sizes never depend on earlier profit, which
    keeps every lot independent of the others.  NULL when ATR is missing or 0.
    """
    st = F.col(strength) if adjust else F.lit(1.0)
    a = F.col(atr)
    raw = F.floor(F.try_divide(st * F.lit(cash * risk_ratio), F.lit(n_atr) * F.nullif(a, F.lit(0.0))))
    size = F.when(a.isNull() | (a == 0), F.lit(None)).when(F.col(signal) != 0, raw).otherwise(F.lit(0))
    return df.withColumn("size", size.cast("long"))
