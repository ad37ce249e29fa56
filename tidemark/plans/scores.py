"""Jobs over model scores: joins to bars and features, evaluation, signals,
sizes and column-wise backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.series import drop_internal
from tidemark.operators import dataset as ds
from tidemark.operators import evaluate as ev
from tidemark.operators import indicators as ind
from tidemark.operators import returns as ret
from tidemark.operators import signals as sig
from tidemark.plans.bars import BARS_SQL, load_bars
from tidemark.plans.features import FORWARD_LABEL_SQL, load_features
from tidemark.session import cut_lineage, written
from tidemark.sources.scores import SCORE_KEYS, clean_scores
from tidemark.sources.tables import read_table

KEYS = SCORE_KEYS


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_scores(read_table(spark, data_dir, "model_scores"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar label of every bar (NULL on each symbol's last bar)."""
    return ind.add_forward_label(load_bars(spark, data_dir)).select(
        "symbol", "date", F.col("forward_move").alias("label"))


def scored_returns_of(scores: DataFrame, features: DataFrame) -> DataFrame:
    return scores.join(features.select("symbol", "date", "return_b1d"), ["symbol", "date"]).select(
        *KEYS, "date", "pred_up_proba", "return_b1d")


def scored_bars_of(scores: DataFrame, bars: DataFrame) -> DataFrame:
    return scores.join(bars, ["symbol", "date"]).select(
        *KEYS, "date", "open", "high", "low", "close", "volume", "pred_up_proba")


def load_scored_returns(spark, data_dir):
    return scored_returns_of(load_scores(spark, data_dir), load_features(spark, data_dir))


def load_scored_bars(spark, data_dir):
    return scored_bars_of(load_scores(spark, data_dir), load_bars(spark, data_dir))


def scored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored bar with its unscaled one-bar log return."""
    return load_scored_returns(spark, data_dir)


def scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored bar with its prices and volume."""
    return load_scored_bars(spark, data_dir)


def _labelled(spark, data_dir):
    return load_scores(spark, data_dir).join(load_labels(spark, data_dir), ["symbol", "date"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of scores against next-bar labels per model, symbol and role."""
    return ev.roc_auc(_labelled(spark, data_dir), KEYS)


def score_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of scores per model, symbol and role."""
    return ev.score_stddev(load_scores(spark, data_dir), KEYS)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine positional score deciles per model, symbol and role."""
    return ev.score_deciles(load_scores(spark, data_dir), KEYS)


def score_distribution(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Median and histogram of scores per model and role, over all symbols."""
    return ev.score_distribution(load_scores(spark, data_dir), ["model", "role"], bins)


def _weights(spark, data_dir, bins=5, max_weight=5.0):
    feats = ds.chrono_split(load_features(spark, data_dir))
    return ds.sample_weights(feats, bins, max_weight).select("symbol", "date", "sample_weight")


def weighted_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted log loss and weighted AUC per model and role."""
    df = (_labelled(spark, data_dir).join(_weights(spark, data_dir), ["symbol", "date"], "left")
          .select("model", "role", "pred_up_proba", "label",
                  F.coalesce(F.col("sample_weight"), F.lit(1.0)).alias("weight")))
    # Log loss and AUC both read the weighted scores: checkpoint them once
    # instead of deriving the feature table and weights twice.
    df = cut_lineage(df)
    keys = ["model", "role"]
    return (ev.weighted_log_loss(df, keys).join(ev.weighted_auc(df, keys), keys)
            .select(*keys, "rows", "log_loss", "weighted_auc"))


def model_evaluation_of(scores: DataFrame, labels: DataFrame) -> DataFrame:
    keys = ["model", "role"]
    spread = ev.score_stddev(scores, keys)
    auc = ev.roc_auc(scores.join(labels, ["symbol", "date"]), keys).select(*keys, "auc")
    dec = (ev.score_deciles(scores, keys).groupBy(*keys)
           .agg(F.array_sort(F.collect_list(F.struct("k", "value"))).alias("_d"))
           .select(*keys, F.transform("_d", lambda s: s["value"]).alias("deciles")))
    return (spread.join(auc, keys, "left").join(dec, keys, "left")
            .select(*keys, "rows", "auc", "score_std", "deciles"))


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and role: rows, AUC, score spread and deciles."""
    return model_evaluation_of(load_scores(spark, data_dir), load_labels(spark, data_dir))


def run_model_evaluation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write scored returns and scored bars per model and role; return the evaluation."""
    load_scored_returns(spark, data_dir).write.mode("overwrite").partitionBy("model", "role").parquet(
        f"{out_dir}/scored_returns")
    load_scored_bars(spark, data_dir).write.mode("overwrite").partitionBy("model", "role").parquet(
        f"{out_dir}/scored_bars")
    return model_evaluation(spark, data_dir)


def long_only_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long when the score is strictly above the role's up threshold, else flat."""
    return sig.long_only_signal(load_scored_returns(spark, data_dir)).select(*KEYS, "date", "signal")


def _long_short(spark, data_dir):
    return sig.long_short_signal(load_scored_returns(spark, data_dir))


def long_short_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long, short or flat from the role's two thresholds, inclusive at both."""
    return _long_short(spark, data_dir).select(*KEYS, "date", "signal")


def signal_strength(spark: SparkSession, data_dir: str, scale: float = 1.0) -> DataFrame:
    """Strength of the long-short signal relative to its threshold."""
    return sig.signal_strength(_long_short(spark, data_dir), scale=scale).select(
        *KEYS, "date", "signal", "strength")


def decile_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength from where each score falls among its group's deciles."""
    scores = load_scores(spark, data_dir)
    return sig.decile_strength(scores, ev.score_deciles(scores, KEYS), KEYS).select(
        *KEYS, "date", "strength")


def sized_bars_of(scored: DataFrame, thresholds=sig.DEFAULT_THRESHOLDS, cash=1_000_000.0,
                  risk_ratio=0.03, n_atr=3.0, adjust=False, scale=1.0, period=20) -> DataFrame:
    """Scored bars with long-short signal, strength, sizing ATR (restarting per role) and size."""
    df = sig.long_short_signal(scored, thresholds)
    df = sig.signal_strength(df, thresholds, scale)
    df = ind.add_atr_sma(df, period, KEYS, name="atr")
    return sig.atr_position_size(df, cash, risk_ratio, n_atr, adjust)


def atr_position_size(spark: SparkSession, data_dir: str, cash: float = 1_000_000.0,
                      risk_ratio: float = 0.03, n_atr: float = 3.0, adjust: bool = False) -> DataFrame:
    """Lot size per signalled bar from initial cash, risk ratio and sizing ATR."""
    return sized_bars_of(load_scored_bars(spark, data_dir), cash=cash, risk_ratio=risk_ratio,
                         n_atr=n_atr, adjust=adjust).select(*KEYS, "date", "signal", "atr", "size")


def _gross(spark, data_dir):
    return ret.gross_returns(_long_short(spark, data_dir), KEYS)


def gross_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of holding yesterday's long-short signal and its compounded value."""
    return _gross(spark, data_dir).select(*KEYS, "date", "held", "gross", "value")


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position change per day and the number and share of trading days."""
    return ret.turnover(_gross(spark, data_dir), KEYS).select(
        *KEYS, "date", "turnover", "trade_days", "trade_share")


def net_returns(spark: SparkSession, data_dir: str, commission: float = 0.002) -> DataFrame:
    """Return after commission on position changes and its compounded value."""
    df = ret.net_returns(ret.turnover(_gross(spark, data_dir), KEYS), commission, KEYS)
    return df.select(*KEYS, "date", "net", "net_value")


def buy_hold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded value of holding the symbol from the second scored row on."""
    return ret.buy_hold_curve(load_scored_returns(spark, data_dir), KEYS).select(
        *KEYS, "date", "longhold_val")


def hold_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-and-reverse position from the long-short signal."""
    return sig.hold_position(_long_short(spark, data_dir), KEYS).select(*KEYS, "date", "position")


def vector_backtest_of(scored: DataFrame, role: str = "test", down: float = 0.32,
                       up: float = 0.35, commission: float = 0.002) -> DataFrame:
    """Long-only and long-short score rules against buy and hold, column-wise.

    Rows with any NULL (each series' first row) are dropped before the
    compounded values start.
    """
    th = {role: (down, up)}
    df = scored.filter(F.col("role") == role)
    df = sig.long_only_signal(df, th, name="_lo")
    df = sig.long_short_signal(df, th, name="_ls")
    for rule, s in (("longonly", "_lo"), ("longshort", "_ls")):
        df = ret.gross_returns(df, KEYS, signal=s, prefix=f"_{rule}_")
        df = ret.turnover(df, KEYS, held=f"_{rule}_held", prefix=f"_{rule}_")
        df = df.withColumn(f"_{rule}_net", F.col(f"_{rule}_gross")
                           - F.col(f"_{rule}_turnover") * F.lit(commission))
    base = ["return_b1d", "pred_up_proba", "_longonly_held", "_longonly_gross", "_longonly_net",
            "_longshort_held", "_longshort_gross", "_longshort_net"]
    df = drop_internal_keep(df, base).dropna("any", subset=base)
    from tidemark.functions.series import running
    w = running(KEYS)
    cols = {"longhold_val": F.exp(F.sum("return_b1d").over(w))}
    for rule in ("longonly", "longshort"):
        cols[f"{rule}_predret_position"] = F.col(f"_{rule}_held")
        cols[f"{rule}_predret_gross"] = F.col(f"_{rule}_gross")
        cols[f"{rule}_predval_gross"] = F.exp(F.sum(f"_{rule}_gross").over(w))
        cols[f"{rule}_predret_net"] = F.col(f"_{rule}_net")
        cols[f"{rule}_predval_net"] = F.exp(F.sum(f"_{rule}_net").over(w))
    df = df.withColumns(cols)
    return df.select(*KEYS, "date", "return_b1d", "pred_up_proba", "longhold_val",
                     *[f"{r}_{c}" for r in ("longonly", "longshort")
                       for c in ("predret_position", "predret_gross", "predval_gross",
                                 "predret_net", "predval_net")])


def drop_internal_keep(df: DataFrame, keep) -> DataFrame:
    """Drop helper columns except the block layout and ``keep``."""
    return df.drop(*[c for c in df.columns if c.startswith("_") and c not in keep
                     and c not in ("_i", "_blk", "_j")])


def vector_backtest(spark: SparkSession, data_dir: str, role: str = "test", down: float = 0.32,
                    up: float = 0.35, commission: float = 0.002, out_dir: str | None = None) -> DataFrame:
    """Column-wise backtest of the long-only and long-short rules on one role.

    The table is written to ``vector_backtest`` in ``out_dir``, or beside the checkpoints without one.
    """
    result = vector_backtest_of(load_scored_returns(spark, data_dir), role, down, up, commission)
    return written(result, "vector_backtest", out_dir)


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best epoch and value of each training metric per run and model."""
    return ev.best_iteration(read_table(spark, data_dir, "fit_history"))[0]


def rejected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric names that are neither a loss nor an AUC, with their run and model."""
    return ev.best_iteration(read_table(spark, data_dir, "fit_history"))[1]


BEST_ITERATION_SQL = """
SELECT run_id, model, metric,
       CASE WHEN metric LIKE '%loss' THEN min(value) ELSE max(value) END AS best_value,
       CAST(CASE WHEN metric LIKE '%loss' THEN arg_min(epoch, (value, epoch))
                 ELSE arg_min(epoch, (-value, epoch)) END AS INTEGER) AS best_epoch
FROM fit_history
WHERE (metric LIKE '%loss' OR metric LIKE '%auc') AND value IS NOT NULL AND NOT isnan(value)
GROUP BY run_id, model, metric
"""

SCORE_STDDEV_SQL = """
WITH s AS (
  SELECT model, upper(regexp_replace(regexp_replace(src_file, '\\.[cC][sS][vV]$', ''), '^\\^', '')) AS symbol,
         role, bar_date, arg_min(pred_up_proba, src_file) AS p
  FROM model_scores GROUP BY ALL)
SELECT model, symbol, role, count(*) AS rows, stddev_pop(p) AS score_std FROM s GROUP BY ALL
"""

# Scores with the symbol taken from the series file name, exact repeats once.
CLEAN_SCORES_SQL = """
SELECT model, upper(regexp_replace(regexp_replace(src_file, '\\.[cC][sS][vV]$', ''), '^\\^', '')) AS symbol,
       role, bar_date AS date, arg_min(pred_up_proba, src_file) AS p
FROM model_scores GROUP BY ALL"""

# Exact AUC from mid-ranks: (sum of positive mid-ranks - P(P+1)/2) / (P*N).
ROC_AUC_SQL = f"""
WITH s AS ({CLEAN_SCORES_SQL}),
l AS ({FORWARD_LABEL_SQL}),
j AS (SELECT s.model, s.symbol, s.role, s.p, l.forward_move AS label
      FROM s JOIN l ON s.symbol = l.symbol AND s.date = l.date WHERE l.forward_move IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY model, symbol, role ORDER BY p)
               + (count(*) OVER (PARTITION BY model, symbol, role, p) - 1) / 2.0 AS midrank FROM j),
g AS (SELECT model, symbol, role, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives,
             sum(midrank) FILTER (WHERE label = 1) AS rank_sum
      FROM r GROUP BY model, symbol, role)
SELECT model, symbol, role, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM g
"""

# Decile k = sorted score at index floor(k/10 * N), the product taken in double.
SCORE_DECILES_SQL = f"""
WITH s AS ({CLEAN_SCORES_SQL}),
r AS (SELECT model, symbol, role, p,
             row_number() OVER (PARTITION BY model, symbol, role ORDER BY p) - 1 AS idx,
             count(*) OVER (PARTITION BY model, symbol, role) AS n FROM s),
k AS (SELECT unnest(range(1, 10)) AS k)
SELECT model, symbol, role, CAST(k AS INTEGER) AS k, p AS value
FROM r JOIN k ON idx = floor(CAST(k AS DOUBLE) / 10.0 * CAST(n AS DOUBLE))
"""

# Each cleaned score with the prices and volume of its bar.
SCORED_BARS_SQL = f"""
WITH s AS ({CLEAN_SCORES_SQL}), b AS ({BARS_SQL})
SELECT s.model, s.symbol, s.role, s.date, b.open, b.high, b.low, b.close, b.volume, s.p AS pred_up_proba
FROM s JOIN b ON s.symbol = b.symbol AND s.date = b.date
"""

# Pooled median and 20-bin histogram over [0, 1] per model and role, every bin listed.
SCORE_DISTRIBUTION_SQL = f"""
WITH s AS ({CLEAN_SCORES_SQL}),
m AS (SELECT model, role, median(p) AS median FROM s GROUP BY model, role),
c AS (SELECT model, role, CAST(least(floor(p * 20), 19) AS INTEGER) AS bin, count(*) AS rows
      FROM s GROUP BY ALL),
g AS (SELECT model, role, median, unnest(range(0, 20)) AS bin FROM m)
SELECT g.model, g.role, CAST(g.bin AS INTEGER) AS bin, CAST(g.bin AS DOUBLE) / 20.0 AS bin_lo,
       coalesce(c.rows, 0) AS rows, g.median
FROM g LEFT JOIN c ON g.model = c.model AND g.role = c.role AND g.bin = c.bin
"""

# pos = bounds of [0, d1..d9, 1] strictly below the score; strength from the
# table of signals.DECILE_STRENGTHS by pos, NULL above 1.
DECILE_STRENGTH_SQL = f"""
WITH s AS ({CLEAN_SCORES_SQL}),
d AS ({SCORE_DECILES_SQL}),
c AS (SELECT s.model, s.symbol, s.role, s.date, s.p,
             count(d.value) FILTER (WHERE d.value < s.p) AS below
      FROM s LEFT JOIN d ON s.model = d.model AND s.symbol = d.symbol AND s.role = d.role
      GROUP BY s.model, s.symbol, s.role, s.date, s.p),
q AS (SELECT *, below + CASE WHEN p > 0 THEN 1 ELSE 0 END + CASE WHEN p > 1 THEN 1 ELSE 0 END AS pos FROM c)
SELECT model, symbol, role, date,
       CASE WHEN pos <= 10 THEN CAST(list_extract([{", ".join(str(v) for v in sig.DECILE_STRENGTHS)}], pos + 1)
                                     AS DOUBLE) END AS strength
FROM q
"""
