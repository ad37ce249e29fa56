"""Indicator, label and feature-table jobs over the ingested bars.

Each job reads ``vendor_bars`` from ``data_dir``, ingests it (one clean bar
per symbol and date, partitioned by symbol) and adds the requested
columns.  Only the columns a job returns are computed: Catalyst prunes
unused window expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import indicators as ind
from tidemark.operators import returns as ret
from tidemark.operators import signals as sig
from tidemark.plans.bars import BARS_SQL, load_bars

W = ind.DEFAULT_WINDOWS
#: A bar takes few bytes, but its features take many, so feature tasks are sized by their bars.
#: Every task first prepares all indicators, which takes as long as some 6,000 bars.
BARS_PER_TASK = 32768


def _cols(prefix_fmt: list[str], windows=W) -> list[str]:
    return [f.format(n=n) for n in windows for f in prefix_fmt]


def _bars(spark, data_dir):
    return load_bars(spark, data_dir)


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar body (close - open) and range (high - low)."""
    return ind.add_price_range(_bars(spark, data_dir)).select("symbol", "date", "close_open", "high_low")


def forward_label(spark: SparkSession, data_dir: str, ratio: float = 1.0025) -> DataFrame:
    """Next-bar direction label and change."""
    return ind.add_forward_label(_bars(spark, data_dir), ratio).select(
        "symbol", "date", "forward_move", "forward_change")


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar log return of close."""
    return ind.add_log_return(_bars(spark, data_dir)).select("symbol", "date", "return_b1d")


def rolling_return(spark: SparkSession, data_dir: str, windows=W) -> DataFrame:
    """Trailing sum and sample std of log returns."""
    return ind.add_rolling_return(_bars(spark, data_dir), windows).select(
        "symbol", "date", *_cols(["return_b{n}d", "return_b{n}d_std"], windows))


def rolling_volume(spark: SparkSession, data_dir: str, windows=W) -> DataFrame:
    """Trailing mean and sample std of volume."""
    return ind.add_rolling_volume(_bars(spark, data_dir), windows).select(
        "symbol", "date", *_cols(["vlm_{n}d_avg", "vlm_{n}d_std"], windows))


def rolling_price(spark: SparkSession, data_dir: str, windows=W) -> DataFrame:
    """Trailing simple moving average and sample std of close."""
    return ind.add_rolling_price(_bars(spark, data_dir), windows).select(
        "symbol", "date", *_cols(["price_{n}d_sma", "price_{n}d_std"], windows))


def ewma(spark: SparkSession, data_dir: str, windows=W) -> DataFrame:
    """Exponentially weighted mean of close over all history."""
    return ind.add_ewma(_bars(spark, data_dir), windows).select(
        "symbol", "date", *_cols(["price_{n}d_ewma"], windows))


def ma_cross_flags(spark: SparkSession, data_dir: str, short: int = 10, long: int = 20) -> DataFrame:
    """Golden and dead crosses of the short and long moving averages."""
    return ind.add_ma_cross_flags(_bars(spark, data_dir), short, long).select(
        "symbol", "date", "is_pricema_gold", "is_pricema_dead")


def rsi(spark: SparkSession, data_dir: str, windows=W) -> DataFrame:
    """Wilder relative strength index."""
    return ind.add_rsi(_bars(spark, data_dir), windows).select(
        "symbol", "date", *_cols(["rsi_{n}d"], windows))


def rsi_flags(spark: SparkSession, data_dir: str, windows=W, low: float = 20,
              high: float = 80) -> DataFrame:
    """Flags for leaving the oversold and overbought zones."""
    return ind.add_rsi_flags(_bars(spark, data_dir), windows, low, high).select(
        "symbol", "date", *_cols(["is_rsi{n}_gold", "is_rsi{n}_dead"], windows))


def macd(spark: SparkSession, data_dir: str, fast: int = 12, slow: int = 26,
         signal: int = 9) -> DataFrame:
    """MACD line, signal line and histogram."""
    return ind.add_macd(_bars(spark, data_dir), fast, slow, signal).select(
        "symbol", "date", "macd", "macdsignal", "macdhist")


def macd_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for the MACD histogram crossing zero."""
    return ind.add_macd_flags(_bars(spark, data_dir)).select(
        "symbol", "date", "is_macd_gold", "is_macd_dead")


def bollinger_bands(spark: SparkSession, data_dir: str, windows=W, k: float = 2.0) -> DataFrame:
    """Bollinger bands of close."""
    return ind.add_bollinger_bands(_bars(spark, data_dir), windows, k).select(
        "symbol", "date", *_cols(["boll{n}_lower", "boll{n}_mid", "boll{n}_upper"], windows))


def bollinger_flags(spark: SparkSession, data_dir: str, windows=W, k: float = 2.0) -> DataFrame:
    """Flags for close entering the zones beyond the Bollinger bands."""
    return ind.add_bollinger_flags(_bars(spark, data_dir), windows, k).select(
        "symbol", "date", *_cols(["is_boll{n}_gold", "is_boll{n}_dead"], windows))


def atr_wilder(spark: SparkSession, data_dir: str, windows=W) -> DataFrame:
    """Average true range with Wilder smoothing."""
    return ind.add_atr_wilder(_bars(spark, data_dir), windows).select(
        "symbol", "date", *_cols(["atr_{n}d"], windows))


def atr_sma(spark: SparkSession, data_dir: str, period: int = 20) -> DataFrame:
    """Position-sizing ATR, back-filled to the first rows."""
    return ind.add_atr_sma(_bars(spark, data_dir), period).select("symbol", "date", "atr_sma")


def chaikin_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chaikin accumulation/distribution line."""
    return ind.add_chaikin_ad(_bars(spark, data_dir)).select("symbol", "date", "chaikin")


def chaikin_ad_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chaikin A/D line over the symbol's total volume."""
    return ind.add_chaikin_ad_normalized(_bars(spark, data_dir)).select(
        "symbol", "date", "chaikin_norm")


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume."""
    return ind.add_obv(_bars(spark, data_dir)).select("symbol", "date", "obv")


def sma_cross_signal(spark: SparkSession, data_dir: str, short_win: int = 10,
                     long_win: int = 20) -> DataFrame:
    """Signal from strict crossings of the short and long moving averages."""
    return ind.add_sma_cross_signal(_bars(spark, data_dir), short_win, long_win).select(
        "symbol", "date", "signal")


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-row feature table of all ingested symbols."""
    return ind.feature_table(load_bars(spark, data_dir, bars_per_task=BARS_PER_TASK))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58-column indicator and label table, complete rows only."""
    return load_features(spark, data_dir)


def write_feature_table(features: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the feature table as Parquet partitioned by symbol."""
    features.write.mode(mode).partitionBy("symbol").parquet(path)


def crossover_vs_buy_hold(bars: DataFrame, short_win: int = 10, long_win: int = 20,
                          commission: float = 0.002) -> DataFrame:
    """Per symbol: compounded value of a stop-and-reverse moving-average crossover
    strategy after commission, against buy and hold."""
    keys = ["symbol"]
    df = ind.add_sma_cross_signal(bars, short_win, long_win)
    df = ind.add_log_return(df)
    df = sig.hold_position(df, keys)
    df = ret.gross_returns(df, keys, signal="position")
    df = ret.turnover(df, keys)
    df = ret.net_returns(df, commission, keys)
    out = df.groupBy("symbol").agg(
        F.exp(F.sum("net")).alias("strategy_value"),
        F.exp(F.sum("return_b1d")).alias("buy_hold_value"),
        F.count_if(F.col("turnover") > 0).alias("position_changes"),
        F.count(F.lit(1)).alias("_n"))
    return (out.filter(F.col("_n") >= 2)
            .select("symbol", "strategy_value", "buy_hold_value",
                    (F.col("strategy_value") > F.col("buy_hold_value")).alias("beats"),
                    "position_changes"))


def sma_crossover_vs_buy_hold(spark: SparkSession, data_dir: str, short_win: int = 10,
                              long_win: int = 20, commission: float = 0.002) -> DataFrame:
    """Does a moving-average crossover beat buy and hold after commission, per symbol?"""
    return crossover_vs_buy_hold(_bars(spark, data_dir), short_win, long_win, commission)


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs return (tables registered as views).

_SERIES = f"""
WITH b AS ({BARS_SQL}),
s AS (SELECT *, row_number() OVER w - 1 AS i,
             lag(close) OVER w AS prev_close, lead(close) OVER w AS next_close
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date))
"""

PRICE_RANGE_SQL = f"""{_SERIES}
SELECT symbol, date, close - open AS close_open, high - low AS high_low FROM s
"""

FORWARD_LABEL_SQL = f"""{_SERIES}
SELECT symbol, date, CASE WHEN next_close IS NULL THEN NULL
                          WHEN next_close > 1.0025 * close THEN 1 ELSE 0 END AS forward_move,
       next_close - close AS forward_change FROM s
"""

LOG_RETURN_SQL = f"""{_SERIES}
SELECT symbol, date, CASE WHEN close > 0 AND prev_close > 0 THEN ln(close) - ln(prev_close) END
       AS return_b1d FROM s
"""


def _rolling_sql(expr: str, names: list[tuple[str, str]], windows=W) -> str:
    parts = []
    for n in windows:
        for name, agg in names:
            parts.append(
                f"CASE WHEN count({expr}) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN "
                f"{n - 1} PRECEDING AND CURRENT ROW) = {n} THEN {agg}({expr}) OVER (PARTITION BY "
                f"symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END "
                f"AS {name.format(n=n)}")
    return ", ".join(parts)


ROLLING_RETURN_SQL = f"""{_SERIES},
r AS (SELECT *, CASE WHEN close > 0 AND prev_close > 0 THEN ln(close) - ln(prev_close) END AS rt
      FROM s)
SELECT symbol, date, {_rolling_sql('rt', [('return_b{n}d', 'sum'), ('return_b{n}d_std', 'stddev_samp')])}
FROM r
"""

ROLLING_VOLUME_SQL = f"""{_SERIES}
SELECT symbol, date, {_rolling_sql('CAST(volume AS DOUBLE)', [('vlm_{n}d_avg', 'avg'), ('vlm_{n}d_std', 'stddev_samp')])}
FROM s
"""

ROLLING_PRICE_SQL = f"""{_SERIES}
SELECT symbol, date, {_rolling_sql('close', [('price_{n}d_sma', 'avg'), ('price_{n}d_std', 'stddev_samp')])}
FROM s
"""

BOLLINGER_BANDS_SQL = f"""{_SERIES},
m AS (SELECT symbol, date, {_rolling_sql('close', [('mid{n}', 'avg'), ('sd{n}', 'stddev_pop')])} FROM s)
SELECT symbol, date,
       mid5 - 2 * sd5 AS boll5_lower, mid5 AS boll5_mid, mid5 + 2 * sd5 AS boll5_upper,
       mid10 - 2 * sd10 AS boll10_lower, mid10 AS boll10_mid, mid10 + 2 * sd10 AS boll10_upper,
       mid20 - 2 * sd20 AS boll20_lower, mid20 AS boll20_mid, mid20 + 2 * sd20 AS boll20_upper
FROM m
"""


def _bollinger_flags_sql(windows=W) -> str:
    zones = ", ".join(
        f"coalesce(close > (mid{n} + 2 * sd{n}) + 1e-9 * abs(mid{n} + 2 * sd{n}), false) AS up{n}, "
        f"coalesce(close < (mid{n} - 2 * sd{n}) - 1e-9 * abs(mid{n} - 2 * sd{n}), false) AS dn{n}"
        for n in windows)
    flags = ", ".join(
        f"CASE WHEN up{n} AND NOT coalesce(lag(up{n}) OVER w, false) THEN 1 ELSE 0 END AS is_boll{n}_gold, "
        f"CASE WHEN dn{n} AND NOT coalesce(lag(dn{n}) OVER w, false) THEN 1 ELSE 0 END AS is_boll{n}_dead"
        for n in windows)
    return f"""{_SERIES},
m AS (SELECT symbol, date, close, {_rolling_sql('close', [('mid{n}', 'avg'), ('sd{n}', 'stddev_pop')], windows)}
      FROM s),
z AS (SELECT symbol, date, {zones} FROM m)
SELECT symbol, date, {flags} FROM z WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""


# Entering the zone above the upper (gold) or below the lower (dead) band.
BOLLINGER_FLAGS_SQL = _bollinger_flags_sql()

CHAIKIN_AD_SQL = f"""{_SERIES}
SELECT symbol, date, sum(CASE WHEN high <> low THEN ((close - low) - (high - close)) / (high - low) * volume
                              ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date
                              ROWS UNBOUNDED PRECEDING) AS chaikin FROM s
"""

# Chaikin line over the symbol's total volume.
CHAIKIN_AD_NORMALIZED_SQL = f"""
WITH c AS ({CHAIKIN_AD_SQL}),
b AS ({BARS_SQL}),
v AS (SELECT symbol, sum(volume) AS total FROM b GROUP BY symbol)
SELECT c.symbol, c.date, CASE WHEN v.total <> 0 THEN c.chaikin / v.total END AS chaikin_norm
FROM c JOIN v ON c.symbol = v.symbol
"""

# Trailing 20-row mean of true range from row 20 on, rows before it back-filled.
ATR_SMA_SQL = f"""{_SERIES},
t AS (SELECT *, CASE WHEN i >= 1 THEN greatest(high - low, abs(high - prev_close), abs(low - prev_close))
                END AS tr FROM s),
a AS (SELECT *, CASE WHEN i >= 20 THEN avg(tr) OVER (PARTITION BY symbol ORDER BY date
                                                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS raw
      FROM t)
SELECT symbol, date, CASE WHEN i < 20 THEN max(CASE WHEN i = 20 THEN raw END) OVER (PARTITION BY symbol)
                          ELSE raw END AS atr_sma FROM a
"""

OBV_SQL = f"""{_SERIES}
SELECT symbol, date, CAST(sum(CASE WHEN i = 0 THEN volume WHEN close > prev_close THEN volume
                                   WHEN close < prev_close THEN -volume ELSE 0 END)
                          OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS DOUBLE)
       AS obv FROM s
"""

SMA_CROSS_SIGNAL_SQL = f"""{_SERIES},
m AS (SELECT *, {_rolling_sql('close', [('sma{n}', 'avg')], (10, 20))} FROM s),
p AS (SELECT *, lag(sma10) OVER w AS p10, lag(sma20) OVER w AS p20 FROM m
      WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, CASE WHEN p10 < p20 AND sma10 > sma20 THEN 1
                          WHEN p10 > p20 AND sma10 < sma20 THEN -1 ELSE 0 END AS signal FROM p
"""

MA_CROSS_FLAGS_SQL = f"""{_SERIES},
m AS (SELECT *, {_rolling_sql('close', [('sma{n}', 'avg')], (10, 20))} FROM s),
st AS (SELECT *, coalesce(sma10 > sma20, false) AS state FROM m),
p AS (SELECT *, coalesce(lag(state) OVER (PARTITION BY symbol ORDER BY date), false) AS prev FROM st)
SELECT symbol, date, CAST(NOT prev AND state AS INTEGER) AS is_pricema_gold,
       CAST(prev AND NOT state AS INTEGER) AS is_pricema_dead FROM p
"""
