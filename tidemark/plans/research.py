"""Research jobs over model scores: can they be traded, with which thresholds, and what to order next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import indicators as ind
from tidemark.operators import research as rs
from tidemark.operators import returns as ret
from tidemark.operators import signals as sig
from tidemark.operators import trades as tr
from tidemark.plans.bars import BARS_SQL, load_bars
from tidemark.plans.features import FORWARD_LABEL_SQL
from tidemark.plans.scores import (CLEAN_SCORES_SQL, KEYS, load_scored_bars, load_scored_returns, load_scores,
                                   sized_bars_of)
from tidemark.session import cut_lineage, written

CUTS = tuple(k / 100 for k in range(30, 41))


def score_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do higher scores mean better next days? Hit rate and next return per tenth of the scores."""
    labels = ind.add_forward_label(load_bars(spark, data_dir)).select(
        "symbol", "date", "close", "forward_move", "forward_change")
    return rs.score_return_profile(load_scores(spark, data_dir).join(labels, ["symbol", "date"]))


def portfolio_backtest(spark: SparkSession, data_dir: str, commission: float = 0.002) -> DataFrame:
    """Daily return, value and drawdown of all scored symbols at equal weights, against holding them."""
    signals = sig.long_short_signal(load_scored_returns(spark, data_dir))
    net = ret.net_returns(ret.turnover(ret.gross_returns(signals, KEYS), KEYS), commission, KEYS)
    return rs.portfolio_returns(net)


def tuned_thresholds(spark: SparkSession, data_dir: str, commission: float = 0.002,
                     out_dir: str | None = None) -> DataFrame:
    """Each model's best pair of score thresholds on val, and what it earns on test.

    Results of all pairs are written to ``threshold_results`` in ``out_dir``, or beside the
    checkpoints without one.
    """
    results = rs.threshold_results(load_scored_returns(spark, data_dir), CUTS, commission)
    return rs.best_thresholds(written(results, "threshold_results", out_dir))


def timing_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a model's timing beat the same signals at every other shift in time?"""
    signals = sig.long_short_signal(load_scored_returns(spark, data_dir))
    return rs.timing_significance(cut_lineage(signals.select(*KEYS, "date", "signal", "return_b1d")))


def next_open_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What to close and open at the next open, per model and symbol, after the latest scored test bar.

    The sheet is written to ``orders`` in ``out_dir``, or beside the checkpoints without one.
    """
    sized = cut_lineage(sized_bars_of(load_scored_bars(spark, data_dir).where("role = 'test'")))
    orders = rs.next_orders(sized, tr.atr_lots(sized, KEYS))
    return written(orders.drop("role"), "orders", out_dir)


# Tenths of all scores of a model and role, numbered by one plain sort.
SCORE_RETURN_PROFILE_SQL = f"""
WITH s AS ({CLEAN_SCORES_SQL}), l AS ({FORWARD_LABEL_SQL}), b AS ({BARS_SQL}),
r AS (SELECT s.model, s.role, s.p, l.forward_move AS up, l.forward_change / nullif(b.close, 0) AS gain,
             row_number() OVER (PARTITION BY s.model, s.role ORDER BY s.p, s.symbol, s.date) - 1 AS i,
             count(*) OVER (PARTITION BY s.model, s.role) AS n
      FROM s JOIN l ON s.symbol = l.symbol AND s.date = l.date JOIN b ON s.symbol = b.symbol AND s.date = b.date
      WHERE l.forward_move IS NOT NULL)
SELECT model, role, CAST(10 * i // n + 1 AS INTEGER) AS tenth, count(*) AS rows, min(p) AS min_score,
       max(p) AS max_score, avg(p) AS mean_score, avg(up) AS up_rate, avg(gain) AS mean_return
FROM r GROUP BY ALL
"""
