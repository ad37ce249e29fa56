"""Exploration tables over the feature table: flag rates, histograms,
correlations, column profiles and long feature series.

Wide-to-long reshapes keep the partitioning of their input; per-(symbol,
feature) statistics are then grouped or windowed on keys that the symbol
partitioning already clusters, so they add no shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.series import keys_of, whole, with_series_index
from tidemark.operators.indicators import FLAG_FEATURES, REAL_FEATURES


def first_half(df: DataFrame, keys=("symbol",)) -> DataFrame:
    """Each series' first ``floor(N/2)`` rows in date order (the exploration range)."""
    keys = keys_of(keys)
    df = with_series_index(df, keys)
    n = F.count(F.lit(1)).over(whole(keys))
    return df.withColumn("_n", n).filter(F.col("_i") < F.floor(F.col("_n") / 2)).drop("_n")


def to_long(df: DataFrame, cols: Sequence[str], keys: Sequence[str], name: str = "feature",
            value: str = "value") -> DataFrame:
    """One row per key and column, with the value as double; rows stay in their partition."""
    values = F.array(*[F.col(c).cast("double") for c in cols])
    names = F.array(*[F.lit(c) for c in cols])
    return df.select(*keys, F.posexplode(values).alias("_at", value)).select(*keys, names[F.col("_at")].alias(name), value)


def indicator_rates(features: DataFrame, flags: Sequence[str] = tuple(FLAG_FEATURES),
                    keys=("symbol",)) -> DataFrame:
    """Share of rows on which each flag fires in the first half, ranked per symbol
    (rate descending, then flag name)."""
    keys = keys_of(keys)
    long = to_long(first_half(features, keys), flags, keys, "flag", "v")
    rates = long.groupBy(*keys, "flag").agg(F.avg("v").alias("rate"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("rate"), "flag"))
    return rates.withColumn("rank", rank.cast("int"))


def feature_histograms(features: DataFrame, cols: Sequence[str] = tuple(REAL_FEATURES),
                       bins: int = 20, keys=("symbol",)) -> DataFrame:
    """Equal-width histograms per symbol and feature over the first half, all bins
    listed (empty ones with 0 rows); density is NULL for a constant feature.

    One chain over a ``(keys, feature, value) -> count`` table (pre-aggregated
    map-side): a window gives each group's range and total, values fall into
    bins, and each group's at most ``bins`` counts are laid out over every
    bin, so the feature table is computed once.
    """
    keys = keys_of(keys)
    long = to_long(first_half(features, keys), cols, keys).filter(F.col("value").isNotNull())
    counts = long.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("c"))
    g = Window.partitionBy(*keys, "feature")
    counts = counts.withColumns({"lo": F.min("value").over(g), "hi": F.max("value").over(g),
                                 "total": F.sum("c").over(g)})
    lo, hi = F.col("lo"), F.col("hi")
    x = F.col("value")
    b = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)), F.lit(bins - 1))).cast("int")
    per_bin = counts.groupBy(*keys, "feature", "lo", "hi", "total", b.alias("bin")).agg(
        F.sum("c").alias("rows"))
    per_group = per_bin.groupBy(*keys, "feature", "lo", "hi", "total").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("_rows"))
    out = per_group.select(*keys, "feature", "lo", "hi", "total", "_rows",
                           F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    step = (hi - lo) / F.lit(float(bins))
    bin_lo = lo + F.col("bin") * step
    bin_hi = F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * step)
    rows = F.coalesce(F.element_at("_rows", F.col("bin")), F.lit(0)).cast("long")
    return out.select(*keys, "feature", "bin", bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi"),
                      rows.alias("rows"),
                      F.when(hi > lo, rows / (F.col("total") * (bin_hi - bin_lo))).alias("density"))


def _moment_partials(keys: list[str], cols: list[str]):
    """Per-partition centred moments (count, means, co-moment matrix) per group."""
    import pandas as pd

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for key, g in pdf.groupby(keys, sort=False):
                x = g[cols].to_numpy(dtype="float64")
                n = x.shape[0]
                mean = x.mean(axis=0)
                c = x - mean
                m2 = c.T @ c
                low, high = x.min(axis=0), x.max(axis=0)
                key = key if isinstance(key, tuple) else (key,)
                if key in acc:
                    n0, mean0, m20, low0, high0 = acc[key]
                    low, high = np.minimum(low, low0), np.maximum(high, high0)
                    tot = n0 + n
                    delta = mean - mean0
                    acc[key] = (tot, mean0 + delta * n / tot, m20 + m2 + np.outer(delta, delta) * n0 * n / tot, low, high)
                else:
                    acc[key] = (n, mean, m2, low, high)
        rows = [dict(zip(keys, k), n=v[0], mean=v[1].tolist(), m2=v[2].ravel().tolist(), low=v[3].tolist(), high=v[4].tolist())
                for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=[*keys, "n", "mean", "m2", "low", "high"])
    return run


def _merge_to_corr(keys: list[str], cols: list[str]):
    """Merge a group's partial moments and emit every ordered pair's Pearson r."""
    import pandas as pd
    k = len(cols)

    def run(pdf):
        n, mean, m2 = 0, np.zeros(k), np.zeros((k, k))
        for _, row in pdf.iterrows():
            nb, mb, mb2 = row["n"], np.asarray(row["mean"]), np.asarray(row["m2"]).reshape(k, k)
            tot = n + nb
            delta = mb - mean
            m2 = m2 + mb2 + np.outer(delta, delta) * n * nb / tot
            mean = mean + delta * nb / tot
            n = tot
        # Rounding leaves a constant column a tiny variance, so its range decides.
        constant = np.min(pdf["low"].tolist(), axis=0) == np.max(pdf["high"].tolist(), axis=0)
        var = np.where(constant, 0.0, np.diag(m2))
        out = []
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                if n < 2 or var[i] <= 0 or var[j] <= 0:
                    r = None
                elif i == j:
                    r = 1.0
                else:
                    r = float(m2[i, j] / np.sqrt(var[i] * var[j]))
                out.append((*[pdf[c].iloc[0] for c in keys], a, b, r))
        return pd.DataFrame(out, columns=[*keys, "feature_a", "feature_b", "r"])
    return run


def correlation_matrix(features: DataFrame, cols: Sequence[str] = tuple(REAL_FEATURES),
                       keys=("symbol",)) -> DataFrame:
    """Pearson correlation of every ordered pair of columns per symbol (first half,
    complete rows).

    Each task folds its rows into per-group centred moments (count, means and
    the co-moment matrix, merged batch by batch with the pairwise update of
    Chan et al.), so only one small partial per group and task is shuffled;
    the partials of a group are then merged and turned into correlations.
    NULL for zero variance or fewer than two rows.
    """
    keys = keys_of(keys)
    cols = list(cols)
    half = first_half(features, keys).select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    half = half.dropna("any", subset=cols)
    key_fields = ", ".join(f"`{k}` {half.schema[k].dataType.simpleString()}" for k in keys)
    partials = half.mapInPandas(_moment_partials(keys, cols),
                                f"{key_fields}, n long, mean array<double>, m2 array<double>, "
                                "low array<double>, high array<double>")
    return partials.groupBy(*keys).applyInPandas(
        _merge_to_corr(keys, cols), f"{key_fields}, feature_a string, feature_b string, r double")


def correlated_pairs(corr: DataFrame, threshold: float = 0.9,
                     cols: Sequence[str] = tuple(REAL_FEATURES), keys=("symbol",)) -> DataFrame:
    """For each feature, the other features with ``|r| >= threshold`` in column
    order, labelled ``name:r`` with two decimals; features without any keep an
    empty list."""
    keys = keys_of(keys)
    order = F.create_map(*[x for k, c in enumerate(cols) for x in (F.lit(c), F.lit(k))])
    hit = (F.col("feature_a") != F.col("feature_b")) & (F.abs("r") >= threshold)
    found = corr.groupBy(*keys, F.col("feature_a").alias("feature")).agg(
        F.array_sort(F.collect_list(F.when(hit, F.struct(
            F.element_at(order, F.col("feature_b")).alias("k"),
            F.format_string("%s:%.2f", F.col("feature_b"), F.col("r")).alias("label"))))).alias("_p"))
    return found.select(*keys, "feature", F.transform("_p", lambda s: s["label"]).alias("partners"))


def feature_profile(features: DataFrame, cols: Sequence[str], keys=("symbol",)) -> DataFrame:
    """Per symbol and column: rows, missing, distinct, range, mean, sample std and
    linearly interpolated quartiles (position ``(n-1)*p`` of the sorted values).

    Everything comes from one table of ``(keys, feature, value) -> count``
    (pre-aggregated map-side, so 0/1 flags collapse to two rows per series):
    one sorted window over it gives each value's cumulative position and the
    group mean, and one aggregate gives the rest.  The deviation is summed
    around the mean (two passes over the counts), not from raw squares, and
    no group is ever held in memory as a whole.
    """
    keys = keys_of(keys)
    long = to_long(features, cols, keys)
    counts = long.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("c"))
    v, c = F.col("value"), F.col("c")
    cv = F.when(v.isNotNull(), c)
    g = Window.partitionBy(*keys, "feature")
    ranked = counts.withColumns({
        "cum": F.sum(cv).over(g.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)),
        "n": F.sum(cv).over(g),
        "_mean": F.sum(cv * v).over(g) / F.sum(cv).over(g)})
    aggs = [F.sum(c).alias("rows"), F.sum(F.when(v.isNull(), c)).alias("_missing"),
            F.count(v).alias("distinct"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.max("_mean").alias("mean"), F.max("n").alias("_n"),
            F.sum(F.when(v.isNotNull(), c * F.pow(v - F.col("_mean"), 2))).alias("_ss")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("n") - 1) * F.lit(p)
        lo = F.floor(pos)
        aggs.append(F.min(F.when(F.col("cum") > lo, v)).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("cum") > lo + 1, v)).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_f"))
    out = ranked.groupBy(*keys, "feature").agg(*aggs)
    qcols = []
    for name in ("q1", "median", "q3"):
        lo_v, hi_v, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        qcols.append(F.when(f == 0, lo_v).otherwise(lo_v + f * (hi_v - lo_v)).alias(name))
    std = F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1)))
    return out.select(*keys, "feature", F.col("rows").cast("long").alias("rows"),
                      F.coalesce(F.col("_missing"), F.lit(0)).cast("long").alias("missing"),
                      F.col("distinct").cast("long").alias("distinct"),
                      "min", "max", "mean", std.alias("std"), *qcols)


def feature_series(features: DataFrame, cols: Sequence[str] = tuple(REAL_FEATURES),
                   cuts=(0.5, 0.75), keys=("symbol",)) -> DataFrame:
    """Long series tagged with an exploratory role: a row at a cut belongs to the
    earlier role (``i <= floor(N*cut)``)."""
    keys = keys_of(keys)
    df = with_series_index(features, keys)
    n = F.count(F.lit(1)).over(whole(keys)).cast("double")
    i = F.col("_i")
    df = df.withColumn("role", F.when(i <= F.floor(n * F.lit(cuts[0])), "train")
                       .when(i <= F.floor(n * F.lit(cuts[1])), "val").otherwise("test"))
    return to_long(df.select(*keys, "date", "role", *cols), cols, [*keys, "date", "role"])


def feature_drift(features: DataFrame, cols: Sequence[str] = tuple(REAL_FEATURES), keys=("symbol",),
                  role: str = "role") -> DataFrame:
    """How far val and test values have moved away from train, per series and column.

    ``mean_shift`` counts in train standard deviations (NULL if all train values are equal), ``ks`` is
    the largest gap between the shares of values up to any number, and ``outside`` the share of
    values beyond the train range. Series without train rows are left out.

    Values are counted per role first, so one sorted window over distinct values serves both roles.
    """
    keys = [*keys_of(keys), "feature"]
    long = to_long(features, cols, [*keys[:-1], role])
    roles = ("train", "val", "test")
    counts = long.groupBy(*keys, "value").agg(*(F.count_if(F.col(role) == r).alias(r) for r in roles))
    group, so_far = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0)
    in_train, value = F.when(F.col("train") > 0, F.col("value")), F.col("value")
    train_mean = F.try_divide(F.sum(value * F.col("train")).over(group), F.sum("train").over(group))
    df = counts.withColumns({"_lo": F.min(in_train).over(group), "_hi": F.max(in_train).over(group), "_mean": train_mean,
                             **{f"_share_{r}": F.try_divide(F.sum(r).over(so_far), F.sum(r).over(group)) for r in roles}})
    beyond = (value < F.col("_lo")) | (value > F.col("_hi"))
    deviation = F.sqrt(F.sum(F.col("train") * F.pow(value - F.col("_mean"), 2)) / F.sum("train"))
    moved = lambda r: F.struct(
        F.lit(r).alias("role"), F.sum(r).alias("rows"),
        F.when(F.first("_lo") < F.first("_hi"), F.try_divide(
            F.try_divide(F.sum(F.col(r) * (value - F.col("_mean"))), F.sum(r)), deviation)).alias("mean_shift"),
        F.max(F.abs(F.col("_share_train") - F.col(f"_share_{r}"))).alias("ks"),
        F.try_divide(F.sum(F.when(beyond, F.col(r)).otherwise(0)), F.sum(r)).alias("outside"))
    out = df.where("_mean IS NOT NULL").groupBy(*keys).agg(F.array(moved("val"), moved("test")).alias("_m"))
    return out.select(*keys, F.inline("_m")).where("rows > 0")


def pooled_correlation(features: DataFrame, cols: Sequence[str] = tuple(REAL_FEATURES)) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over the complete rows of all series together.

    NULL for columns without variance and for fewer than two rows.
    """
    rows = features.select(*(F.col(c).cast("double").alias(c) for c in cols)).dropna("any")
    if len(rows.take(2)) < 2:
        matrix = np.full((len(cols), len(cols)), np.nan)
    else:
        # Columns are centred first: raw squares of large volumes would lose the digits that matter.
        middle = rows.agg(*(F.avg(c).alias(c) for c in cols)).first()
        spread = rows.agg(*(F.max(c) > F.min(c) for c in cols)).first()
        centred = rows.select(*((F.col(c) - F.lit(middle[c])).alias(c) for c in cols))
        vectors = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(centred).select("_v")
        matrix = Correlation.corr(vectors, "_v").first()[0].toArray()
        matrix[~np.array(spread), :] = matrix[:, ~np.array(spread)] = np.nan
    found = [(a, b, None if np.isnan(matrix[i, j]) else float(matrix[i, j]))
             for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return features.sparkSession.createDataFrame(found, "feature_a string, feature_b string, r double")
