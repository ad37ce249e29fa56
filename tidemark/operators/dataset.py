"""Training datasets: chronological split, train-only scaling, sample weights,
sequence windows, feature groups and shuffled batches.

Fitted statistics (means, scales, weight ranges) are per symbol and use
train rows only, so val and test rows never move them.  They are computed
with whole-series window aggregates over the symbol partitioning the
feature table already has: no join and no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.series import POS, keys_of, trailing, whole, with_series_index
from tidemark.operators.indicators import REAL_FEATURES
from tidemark.session import cut_lineage

ROLES = ("train", "val", "test")
TARGETS = ("forward_move", "forward_change")
METHODS = ("COPY", "SCALING", "LOG_SCALING", "USER_DEFINE")

# Column order of a dataset built from the default spec: log-scaled columns,
# then scaled columns, then copied flags, the label and the weight.
DATASET_COLUMN_ORDER = [
    "close", "volume", "high_low",
    "atr_5d", "vlm_5d_avg", "vlm_5d_std", "price_5d_sma", "price_5d_std",
    "atr_10d", "vlm_10d_avg", "vlm_10d_std", "price_10d_sma", "price_10d_std",
    "atr_20d", "vlm_20d_avg", "vlm_20d_std", "price_20d_sma", "price_20d_std",
    "close_open", "chaikin", "obv", "return_b1d", "macdsignal", "macdhist",
    "return_b5d", "return_b5d_std", "return_b10d", "return_b10d_std",
    "return_b20d", "return_b20d_std", "rsi_5d", "rsi_10d", "rsi_20d",
    "is_macd_gold", "is_macd_dead", "is_pricema_gold", "is_pricema_dead",
    "is_rsi5_gold", "is_rsi5_dead", "is_boll10_gold", "is_boll10_dead",
    "is_boll20_gold", "is_boll20_dead", "forward_move", "sample_weight"]

LABEL = "forward_move"
WEIGHT = "sample_weight"
NON_FEATURES = ("symbol", "date", "role", LABEL, WEIGHT, "forward_change")


class SpecError(ValueError):
    """The feature spec does not fit the feature table."""


def split_sizes(n: int, splits=(2, 1, 1)) -> tuple[int, int, int]:
    """Row counts of train, val and test for ``n`` rows (ratios in double precision)."""
    if len(splits) != 3:
        raise ValueError("splits needs three parts")
    total = float(sum(splits))
    r = [s / total for s in splits]
    a, b = int(n * r[0]), int(n * r[1])
    return a, b, n - a - b


def chrono_split(df: DataFrame, splits=(2, 1, 1), keys=("symbol",), name: str = "role") -> DataFrame:
    """``role`` by position in each series: first ``floor(N*r0)`` train, next ``floor(N*r1)`` val."""
    if len(splits) != 3 or any(s < 0 for s in splits) or sum(splits) <= 0:
        raise ValueError("splits needs three non-negative parts")
    keys = keys_of(keys)
    total = float(sum(splits))
    r0, r1 = splits[0] / total, splits[1] / total
    df = with_series_index(df, keys)
    n = F.count(F.lit(1)).over(whole(keys)).cast("double")
    n_train = F.floor(n * F.lit(r0))
    n_val = F.floor(n * F.lit(r1))
    i = F.col("_i")
    return df.withColumn(name, F.when(i < n_train, "train").when(i < n_train + n_val, "val")
                         .otherwise("test"))


def _train_only(x: Column, role: str = "role") -> Column:
    return F.when(F.col(role) == "train", x)


def scaling_stats(df: DataFrame, cols: Sequence[str], keys=("symbol",), role: str = "role"
                  ) -> dict[str, tuple[Column, Column]]:
    """Per-series train mean and scale (population std, 0 counted as 1) as window columns."""
    w = whole(keys_of(keys))
    out = {}
    for c in cols:
        x = _train_only(F.col(c).cast("double"), role)
        sd = F.stddev_pop(x).over(w)
        out[c] = (F.avg(x).over(w), F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    return out


def standard_scale(df: DataFrame, cols: Sequence[str], keys=("symbol",), role: str = "role"
                   ) -> DataFrame:
    """Replace each column by ``(x - train mean) / train scale`` of its series."""
    stats = scaling_stats(df, cols, keys, role)
    return df.withColumns({c: (F.col(c).cast("double") - m) / s for c, (m, s) in stats.items()})


def standard_scale_long(df: DataFrame, cols: Sequence[str] = tuple(REAL_FEATURES),
                        keys=("symbol",), role: str = "role") -> DataFrame:
    """One row per ``(symbol, date, feature)`` with the original and scaled value."""
    keys = keys_of(keys)
    stats = scaling_stats(df, cols, keys, role)
    wide = df.select(*keys, "date", role, *[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                 ((F.col(c).cast("double") - m) / s).alias("scaled")).alias(f"_s_{c}")
        for c, (m, s) in stats.items()])
    return (wide.select(*keys, "date", role, F.explode(F.array(*[f"_s_{c}" for c in cols])).alias("s"))
            .select(*keys, "date", role, "s.feature", "s.value", "s.scaled"))


def sample_weights(df: DataFrame, bins: int | None = 5, max_weight: float = 5.0,
                   keys=("symbol",), role: str = "role", change: str = "forward_change",
                   name: str = WEIGHT) -> DataFrame:
    """Weight from equal-width bins of ``|change|`` over the series' train range.

    ``bin = floor(bins*(x-lo)/(hi-lo))`` clamped to ``[0, bins-1]`` (0 when
    ``hi = lo``); weight ``1 + (max_weight-1)*bin/(bins-1)``.  All 1 when
    ``bins`` is None or ``max_weight <= 1``.
    """
    if bins is None or max_weight <= 1:
        return df.withColumn(name, F.lit(1.0))
    if bins < 2:
        raise ValueError("bins must be at least 2")
    keys = keys_of(keys)
    w = whole(keys)
    x = F.abs(F.col(change))
    lo = F.min(_train_only(x, role)).over(w)
    hi = F.max(_train_only(x, role)).over(w)
    df = df.withColumns({"_wlo": lo, "_whi": hi})
    lo, hi = F.col("_wlo"), F.col("_whi")
    raw = F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo))
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    return df.withColumn(name, F.lit(1.0) + F.lit(float(max_weight - 1)) * b / F.lit(float(bins - 1))
                         ).drop("_wlo", "_whi")


def spec_methods(spec_rows: Sequence[tuple[str, str | None]]) -> dict[str, str]:
    """Feature -> method for the rows of a feature spec that are used (method not null)."""
    out = {}
    for feature, method in spec_rows:
        if method is None:
            continue
        if method not in METHODS:
            raise SpecError(f"unknown method {method!r} for {feature!r}")
        out[feature] = method
    return out


def validate_spec(columns: Sequence[str], methods: Mapping[str, str],
                  keep: Sequence[str] | None = None) -> None:
    """A spec naming a missing column, or a kept column without a method, is an error."""
    missing = [f for f in methods if f not in columns]
    if missing:
        raise SpecError(f"spec names columns the feature table lacks: {missing}")
    if keep is not None:
        uncovered = [c for c in keep if c not in methods and c != LABEL]
        if uncovered:
            raise SpecError(f"kept columns without a method: {uncovered}")


def dataset_columns(methods: Mapping[str, str]) -> list[str]:
    """Output column order: the canonical order first, any other column after."""
    used = [c for c in methods if methods[c] != "USER_DEFINE" and c not in (LABEL,)]
    known = [c for c in DATASET_COLUMN_ORDER if c in used]
    rest = [c for m in ("LOG_SCALING", "SCALING", "COPY") for c in used
            if methods[c] == m and c not in known]
    return known + rest + [LABEL, WEIGHT]


def make_dataset(features: DataFrame, methods: Mapping[str, str], splits=(2, 1, 1),
                 bins: int | None = None, max_weight: float = 1.0, keys=("symbol",),
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Select, log-transform, split, scale and weight in that order.

    LOG_SCALING columns become ``ln(1+x)``; LOG_SCALING and SCALING columns
    are then standardised with train statistics of their symbol; COPY
    columns and the label pass through; ``sample_weight`` comes from
    ``|forward_change|``, which is then dropped.
    """
    keys = keys_of(keys)
    validate_spec(features.columns, methods, keep)
    scaled = [c for c, m in methods.items() if m in ("SCALING", "LOG_SCALING")]
    df = features.withColumns({c: F.log1p(F.col(c).cast("double"))
                               for c, m in methods.items() if m == "LOG_SCALING"})
    df = chrono_split(df, splits, keys)
    df = standard_scale(df, scaled, keys)
    df = sample_weights(df, bins, max_weight, keys)
    out_cols = dataset_columns(methods)
    return df.select(*keys, "date", "role", *out_cols)


def fitted_statistics(features: DataFrame, methods: Mapping[str, str], splits=(2, 1, 1),
                      keys=("symbol",)) -> DataFrame:
    """Per symbol: train mean and scale of every scaled column and the train range
    of ``|forward_change|`` (one row per symbol and column)."""
    keys = keys_of(keys)
    scaled = [c for c, m in methods.items() if m in ("SCALING", "LOG_SCALING")]
    df = features.withColumns({c: F.log1p(F.col(c).cast("double"))
                               for c, m in methods.items() if m == "LOG_SCALING"})
    df = chrono_split(df, splits, keys).filter(F.col("role") == "train")
    stats = df.groupBy(*keys).agg(
        *[F.struct(F.lit(c).alias("column"), F.avg(F.col(c).cast("double")).alias("mean"),
                   F.stddev_pop(F.col(c).cast("double")).alias("scale"),
                   F.lit(None).cast("double").alias("lo"),
                   F.lit(None).cast("double").alias("hi")).alias(f"_s{k}")
          for k, c in enumerate(scaled)],
        F.struct(F.lit("abs_forward_change").alias("column"),
                 F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("scale"),
                 F.min(F.abs("forward_change")).alias("lo"),
                 F.max(F.abs("forward_change")).alias("hi")).alias("_sw"))
    parts = [f"_s{k}" for k in range(len(scaled))] + ["_sw"]
    return (stats.select(*keys, F.explode(F.array(*parts)).alias("s"))
            .select(*keys, "s.column", "s.mean",
                    F.when(F.col("s.scale") == 0, F.lit(1.0)).otherwise(F.col("s.scale")).alias("scale"),
                    "s.lo", "s.hi"))


def feature_names(dataset: DataFrame) -> list[str]:
    """Feature columns of a dataset in column order."""
    return [c for c in dataset.columns if c not in NON_FEATURES]


def _frames(cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("float") for c in cols])


def sequence_windows(dataset: DataFrame, seq_len: int = 20, keys=("symbol",),
                     features: Sequence[str] | None = None) -> DataFrame:
    """Stride-one windows of ``seq_len`` consecutive rows within each series and role,
    oldest first, labelled by the last row (weight 1 when it has none)."""
    if seq_len < 1:
        raise ValueError("seq_len must be positive")
    keys = keys_of(keys) + ["role"]
    cols = list(features) if features is not None else feature_names(dataset)
    df = with_series_index(dataset, keys)
    w = trailing(keys, seq_len)
    weight = F.col(WEIGHT) if WEIGHT in dataset.columns else F.lit(1.0)
    # The frame's row count decides completeness, so a consumer that only
    # needs keys and dates never builds the window arrays.
    return (df.withColumns({"_n": F.count(F.lit(1)).over(w),
                            "window": F.collect_list(_frames(cols)).over(w)})
            .filter(F.col("_n") == seq_len)
            .select(*keys, "date", "window", F.col(LABEL).cast("int").alias("label"),
                    F.coalesce(weight.cast("double"), F.lit(1.0)).alias("weight")))


FORBIDDEN_FEATURES = ("forward_move", "forward_change", "sample_weight")


def validate_groups(columns: Sequence[str], groups: Sequence[Mapping]) -> None:
    for g in groups:
        if g["mode"] not in ("window", "last"):
            raise SpecError(f"group {g['group']!r}: unknown mode {g['mode']!r}")
        bad = [f for f in g["features"] if f in FORBIDDEN_FEATURES]
        if bad:
            raise SpecError(f"group {g['group']!r} uses the label or weight as a feature: {bad}")
        missing = [f for f in g["features"] if f not in columns]
        if missing:
            raise SpecError(f"group {g['group']!r} names missing columns: {missing}")


def feature_group_windows(dataset: DataFrame, seq_len: int, groups: Sequence[Mapping],
                          keys=("symbol",), numbered: bool = False) -> DataFrame:
    """One column per named feature group: the whole window (``window`` mode, an
    array of ``seq_len`` frames) or the last row only (``last`` mode).  ``numbered``
    adds ``_i``, the window's position in its series and role."""
    validate_groups(dataset.columns, groups)
    keys = keys_of(keys) + ["role"]
    df = with_series_index(dataset, keys)
    w = trailing(keys, seq_len)
    n = F.count(F.lit(1)).over(w)
    cols = {}
    for g in groups:
        if g["mode"] == "window":
            cols[g["group"]] = F.collect_list(_frames(g["features"])).over(w)
        else:
            cols[g["group"]] = _frames(g["features"])
    weight = F.col(WEIGHT) if WEIGHT in dataset.columns else F.lit(1.0)
    return (df.withColumn("_n", n).withColumns(cols).filter(F.col("_n") == seq_len)
            .select(*keys, "date", *[g["group"] for g in groups],
                    F.col(LABEL).cast("int").alias("label"),
                    F.coalesce(weight.cast("double"), F.lit(1.0)).alias("weight"),
                    *([(F.col(POS) - (seq_len - 1)).alias(POS)] if numbered else [])))


def batch_examples(windows: DataFrame, batch_size: int = 128, seed: int = 0,
                   keys=("symbol",), buckets: int = 1024) -> DataFrame:
    """Shuffle windows per role with a seeded hash and cut them into batches.

    A single sorted pass per role would put every window of the role in one
    task.  Instead windows are spread over ``buckets`` hash buckets; bucket
    sizes give each bucket its offset (a table of at most roles x buckets
    rows, broadcast), and windows are numbered inside their bucket in
    parallel.  Position = offset + rank; batch = position div batch_size.
    """
    keys = keys_of(keys)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("date"))
    # Bucket sizes and ranks both read the hashed keys: checkpoint that narrow
    # frame once rather than deriving the windows twice.
    df = cut_lineage(windows.select(*keys, "role", "date").withColumns({"_h": h, "_bk": F.pmod(h, F.lit(buckets))}))
    counts = df.groupBy("role", "_bk").agg(F.count(F.lit(1)).alias("_cnt"))
    from pyspark.sql import Window
    offsets = counts.select("role", "_bk", F.coalesce(F.sum("_cnt").over(
        Window.partitionBy("role").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    rank = F.row_number().over(Window.partitionBy("role", "_bk").orderBy("_h", *keys, "date"))
    return (df.join(F.broadcast(offsets), ["role", "_bk"])
            .withColumn("_pos", F.col("_off") + rank - 1)
            .select(*keys, "role", "date", F.floor(F.col("_pos") / batch_size).cast("int").alias("batch")))
