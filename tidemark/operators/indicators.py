"""Technical indicators and labels over bar series.

Each ``add_*`` function takes a frame of bars (``open, high, low, close,
volume`` plus the series keys and ``date``) and returns it with the
indicator columns added.  Rows of one series are taken in date order;
windows count rows, not days; series never affect each other.  Missing
values are NULL, never NaN.  All work is JVM window functions over the
series keys, so a frame partitioned by the keys is never re-shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scan import add_linear_scans
from tidemark.functions.series import (POS, full, keys_of, ordered, running,
                                       trailing, with_series_index)

DEFAULT_WINDOWS = (5, 10, 20)
SYMBOL = ("symbol",)


def _prep(df: DataFrame, keys) -> tuple[DataFrame, list[str]]:
    keys = keys_of(keys)
    return with_series_index(df, keys), keys


def _check_windows(windows, allow_one: bool = True) -> None:
    for n in windows:
        if n < 1 or (n == 1 and not allow_one):
            raise ValueError(f"window {n} is not allowed here")


def _once(df: DataFrame, cols: Sequence[str]) -> bool:
    return all(c in df.columns for c in cols)


def add_price_range(df: DataFrame) -> DataFrame:
    """``close_open = close - open``, ``high_low = high - low``."""
    return df.withColumns({"close_open": F.col("close") - F.col("open"),
                           "high_low": F.col("high") - F.col("low")})


def add_neighbours(df: DataFrame, keys=SYMBOL) -> DataFrame:
    """Previous and next close (``_prev_close``, ``_next_close``)."""
    df, keys = _prep(df, keys)
    if _once(df, ["_prev_close", "_next_close"]):
        return df
    w = ordered(keys)
    return df.withColumns({"_prev_close": F.lag("close").over(w),
                           "_next_close": F.lead("close").over(w)})


def add_forward_label(df: DataFrame, ratio: float = 1.0025, keys=SYMBOL) -> DataFrame:
    """``forward_move`` = next close above ``ratio * close``; ``forward_change`` = next close - close.

    Both are NULL on the last row of a series.
    """
    df = add_neighbours(df, keys)
    nxt = F.col("_next_close")
    return df.withColumns({
        "forward_move": F.when(nxt.isNotNull(), (nxt > F.lit(ratio) * F.col("close")).cast("int")),
        "forward_change": nxt - F.col("close")})


def add_log_return(df: DataFrame, keys=SYMBOL) -> DataFrame:
    """``return_b1d = ln(close) - ln(prev close)``; NULL on the first row or a non-positive close."""
    df = add_neighbours(df, keys)
    if "return_b1d" in df.columns:
        return df
    c, p = F.col("close"), F.col("_prev_close")
    return df.withColumn("return_b1d", F.when((c > 0) & (p > 0), F.ln(c) - F.ln(p)))


def add_rolling_return(df: DataFrame, windows=DEFAULT_WINDOWS, keys=SYMBOL) -> DataFrame:
    """Sum and sample std of ``return_b1d`` over ``n`` complete trailing rows."""
    _check_windows(windows, allow_one=False)
    df = add_log_return(df, keys)
    keys = keys_of(keys)
    r = F.col("return_b1d")
    cols = {}
    for n in windows:
        cols[f"return_b{n}d"] = full(F.sum(r), r, n, keys)
        cols[f"return_b{n}d_std"] = full(F.stddev_samp(r), r, n, keys)
    return df.withColumns(cols)


def add_rolling_volume(df: DataFrame, windows=DEFAULT_WINDOWS, keys=SYMBOL) -> DataFrame:
    """Trailing mean and sample std of volume (``vlm_{n}d_avg``, ``vlm_{n}d_std``)."""
    _check_windows(windows, allow_one=False)
    df, keys = _prep(df, keys)
    v = F.col("volume").cast("double")
    cols = {}
    for n in windows:
        cols[f"vlm_{n}d_avg"] = full(F.avg(v), v, n, keys)
        cols[f"vlm_{n}d_std"] = full(F.stddev_samp(v), v, n, keys)
    return df.withColumns(cols)


def add_rolling_price(df: DataFrame, windows=DEFAULT_WINDOWS, keys=SYMBOL) -> DataFrame:
    """Trailing simple moving average and sample std of close."""
    _check_windows(windows)
    df, keys = _prep(df, keys)
    c = F.col("close")
    cols = {}
    for n in windows:
        if f"price_{n}d_sma" not in df.columns:
            cols[f"price_{n}d_sma"] = full(F.avg(c), c, n, keys)
        if f"price_{n}d_std" not in df.columns:
            cols[f"price_{n}d_std"] = full(F.stddev_samp(c), c, n, keys)
    return df.withColumns(cols) if cols else df


def add_ewma(df: DataFrame, windows=DEFAULT_WINDOWS, keys=SYMBOL) -> DataFrame:
    """``price_{n}d_ewma``: weights ``q**k`` over all history, ``q = 1 - 2/(n+1)``, normalised.

    NULL for the first ``n - 1`` rows.
    """
    _check_windows(windows, allow_one=False)
    df, keys = _prep(df, keys)
    specs = [(f"_ewnum_{n}", F.col("close"), 1.0 - 2.0 / (n + 1)) for n in windows]
    df = add_linear_scans(df, keys, specs)
    i = F.col(POS)
    cols = {}
    for n in windows:
        q = 1.0 - 2.0 / (n + 1)
        cols[f"price_{n}d_ewma"] = F.when(
            i >= n - 1, F.col(f"_ewnum_{n}") * F.lit(1.0 - q) / (F.lit(1.0) - F.pow(F.lit(q), i + 1)))
    return df.withColumns(cols).drop(*[s[0] for s in specs])


def add_ma_cross_flags(df: DataFrame, short: int = 10, long: int = 20, keys=SYMBOL) -> DataFrame:
    """``is_pricema_gold`` / ``_dead``: the short SMA moves above / below the long SMA.

    The state is false while either average is missing, so gold can fire on
    the first row where both exist.
    """
    df = add_rolling_price(df, sorted({short, long}), keys)
    keys = keys_of(keys)
    state = F.coalesce(F.col(f"price_{short}d_sma") > F.col(f"price_{long}d_sma"), F.lit(False))
    df = df.withColumn("_ma_state", state)
    prev = F.lag("_ma_state", 1, False).over(ordered(keys))
    return df.withColumns({
        "is_pricema_gold": (~prev & F.col("_ma_state")).cast("int"),
        "is_pricema_dead": (prev & ~F.col("_ma_state")).cast("int")}).drop("_ma_state")


def _seeded(i: Column, seed_at: int, seed: Column, step: Column) -> Column:
    """Input of a seeded average: 0 before ``seed_at``, the seed on it, ``step`` after."""
    return (F.when(i < seed_at, F.lit(0.0)).when(i == seed_at, seed).otherwise(step))


def add_rsi(df: DataFrame, windows=DEFAULT_WINDOWS, keys=SYMBOL) -> DataFrame:
    """Wilder RSI: gains and losses smoothed with ``a = 1/n``, seeded at row ``n``
    by the mean of the first ``n`` changes; 0 when both averages are 0."""
    _check_windows(windows, allow_one=False)
    df = add_neighbours(df, keys)
    keys = keys_of(keys)
    i = F.col(POS)
    d = F.col("close") - F.col("_prev_close")
    df = df.withColumns({"_gain": F.greatest(d, F.lit(0.0)), "_loss": F.greatest(-d, F.lit(0.0))})
    seeds = {}
    for n in windows:
        w = trailing(keys, n)
        seeds[f"_gseed_{n}"] = F.avg("_gain").over(w)
        seeds[f"_lseed_{n}"] = F.avg("_loss").over(w)
    df = df.withColumns(seeds)
    specs = []
    for n in windows:
        q = 1.0 - 1.0 / n
        specs.append((f"_G_{n}", _seeded(i, n, F.col(f"_gseed_{n}"), F.col("_gain") / n), q))
        specs.append((f"_L_{n}", _seeded(i, n, F.col(f"_lseed_{n}"), F.col("_loss") / n), q))
    df = add_linear_scans(df, keys, specs)
    cols = {}
    for n in windows:
        g, l = F.col(f"_G_{n}"), F.col(f"_L_{n}")
        cols[f"rsi_{n}d"] = F.when(i >= n, F.when(g + l == 0, F.lit(0.0))
                                   .otherwise(F.lit(100.0) * g / (g + l)))
    return df.withColumns(cols).drop("_gain", "_loss", *seeds.keys(), *[s[0] for s in specs])


def add_rsi_flags(df: DataFrame, windows=DEFAULT_WINDOWS, low: float = 20, high: float = 80,
                  keys=SYMBOL) -> DataFrame:
    """``is_rsi{n}_gold`` on leaving ``rsi <= low``; ``_dead`` on leaving ``rsi >= high``."""
    missing = [n for n in windows if f"rsi_{n}d" not in df.columns]
    if missing:
        df = add_rsi(df, missing, keys)
    df, keys = _prep(df, keys)
    w = ordered(keys)
    states = {}
    for n in windows:
        r = F.col(f"rsi_{n}d")
        states[f"_lo_{n}"] = F.coalesce(r <= low, F.lit(False))
        states[f"_hi_{n}"] = F.coalesce(r >= high, F.lit(False))
    df = df.withColumns(states)
    cols = {}
    for n in windows:
        lo, hi = F.col(f"_lo_{n}"), F.col(f"_hi_{n}")
        cols[f"is_rsi{n}_gold"] = (F.lag(lo, 1, False).over(w) & ~lo).cast("int")
        cols[f"is_rsi{n}_dead"] = (F.lag(hi, 1, False).over(w) & ~hi).cast("int")
    return df.withColumns(cols).drop(*states.keys())


def add_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
             keys=SYMBOL) -> DataFrame:
    """MACD line, signal line and histogram, with mean-seeded EMAs (``a = 2/(n+1)``).

    The slow EMA is seeded at row ``slow - 1`` by the mean of all closes so
    far, the fast one on the same row by the mean of the last ``fast``
    closes; the signal EMA of the line is seeded ``signal - 1`` rows later.
    All three are NULL before that row.
    """
    if not 1 < fast <= slow or signal < 1:
        raise ValueError("need 1 < fast <= slow and signal >= 1")
    df, keys = _prep(df, keys)
    i = F.col(POS)
    c = F.col("close")
    s0 = slow - 1
    g0 = s0 + signal - 1
    a_f, a_s, a_g = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    df = df.withColumns({"_fseed": F.avg(c).over(trailing(keys, fast)),
                         "_sseed": F.avg(c).over(trailing(keys, slow))})
    df = add_linear_scans(df, keys, [
        ("_ema_f", _seeded(i, s0, F.col("_fseed"), a_f * c), 1.0 - a_f),
        ("_ema_s", _seeded(i, s0, F.col("_sseed"), a_s * c), 1.0 - a_s)])
    df = df.withColumn("_m", F.when(i >= s0, F.col("_ema_f") - F.col("_ema_s")))
    df = df.withColumn("_gseed", F.avg("_m").over(trailing(keys, signal)))
    df = add_linear_scans(df, keys, [
        ("_sig", _seeded(i, g0, F.col("_gseed"), a_g * F.coalesce(F.col("_m"), F.lit(0.0))),
         1.0 - a_g)])
    on = i >= g0
    return df.withColumns({
        "macd": F.when(on, F.col("_m")),
        "macdsignal": F.when(on, F.col("_sig")),
        "macdhist": F.when(on, F.col("_m") - F.col("_sig"))}).drop(
            "_fseed", "_sseed", "_ema_f", "_ema_s", "_m", "_gseed", "_sig")


def add_macd_flags(df: DataFrame, keys=SYMBOL) -> DataFrame:
    """``is_macd_gold``: histogram from <= 0 to > 0; ``_dead``: from >= 0 to < 0."""
    if "macdhist" not in df.columns:
        df = add_macd(df, keys=keys)
    df, keys = _prep(df, keys)
    h = F.col("macdhist")
    prev = F.lag(h).over(ordered(keys))
    return df.withColumns({
        "is_macd_gold": F.coalesce((prev <= 0) & (h > 0), F.lit(False)).cast("int"),
        "is_macd_dead": F.coalesce((prev >= 0) & (h < 0), F.lit(False)).cast("int")})


def add_bollinger_bands(df: DataFrame, windows=DEFAULT_WINDOWS, k: float = 2.0,
                        keys=SYMBOL) -> DataFrame:
    """Trailing mean of close plus and minus ``k`` population standard deviations."""
    _check_windows(windows)
    df, keys = _prep(df, keys)
    c = F.col("close")
    mids = {}
    for n in windows:
        mids[f"boll{n}_mid"] = full(F.avg(c), c, n, keys)
        mids[f"_bsd_{n}"] = full(F.stddev_pop(c), c, n, keys)
    df = df.withColumns(mids)
    cols = {}
    for n in windows:
        m, sd = F.col(f"boll{n}_mid"), F.col(f"_bsd_{n}")
        cols[f"boll{n}_upper"] = m + F.lit(k) * sd
        cols[f"boll{n}_lower"] = m - F.lit(k) * sd
    return df.withColumns(cols).drop(*[f"_bsd_{n}" for n in windows])


def add_bollinger_flags(df: DataFrame, windows=DEFAULT_WINDOWS, k: float = 2.0,
                        keys=SYMBOL, tolerance: float = 1e-9) -> DataFrame:
    """``is_boll{n}_gold`` when close enters the zone above the upper band,
    ``_dead`` when it enters the zone below the lower band (relative tolerance
    ``tolerance`` so rounding noise never counts as a breakout)."""
    if not _once(df, [f"boll{n}_upper" for n in windows]):
        df = add_bollinger_bands(df, windows, k, keys)
    df, keys = _prep(df, keys)
    c = F.col("close")
    states = {}
    for n in windows:
        up, lo = F.col(f"boll{n}_upper"), F.col(f"boll{n}_lower")
        states[f"_up_{n}"] = F.coalesce(c > up + F.lit(tolerance) * F.abs(up), F.lit(False))
        states[f"_dn_{n}"] = F.coalesce(c < lo - F.lit(tolerance) * F.abs(lo), F.lit(False))
    df = df.withColumns(states)
    w = ordered(keys)
    cols = {}
    for n in windows:
        up, dn = F.col(f"_up_{n}"), F.col(f"_dn_{n}")
        cols[f"is_boll{n}_gold"] = (~F.lag(up, 1, False).over(w) & up).cast("int")
        cols[f"is_boll{n}_dead"] = (~F.lag(dn, 1, False).over(w) & dn).cast("int")
    return df.withColumns(cols).drop(*states.keys())


def add_true_range(df: DataFrame, keys=SYMBOL) -> DataFrame:
    """``_tr = max(h - l, |h - prev close|, |l - prev close|)``, NULL on the first row."""
    df = add_neighbours(df, keys)
    if "_tr" in df.columns:
        return df
    h, l, p = F.col("high"), F.col("low"), F.col("_prev_close")
    tr = F.when(p.isNotNull(), F.greatest(h - l, F.abs(h - p), F.abs(l - p)))
    return df.withColumn("_tr", tr)


def add_atr_wilder(df: DataFrame, windows=DEFAULT_WINDOWS, keys=SYMBOL) -> DataFrame:
    """``atr_{n}d``: true range smoothed with ``a = 1/n``, seeded at row ``n`` by the
    mean of the first ``n`` true ranges; NULL before."""
    _check_windows(windows)
    df = add_true_range(df, keys)
    keys = keys_of(keys)
    i = F.col(POS)
    tr = F.col("_tr")
    seeds = {f"_aseed_{n}": F.avg(tr).over(trailing(keys, n)) for n in windows}
    df = df.withColumns(seeds)
    specs = [(f"_atr_{n}", _seeded(i, n, F.col(f"_aseed_{n}"), tr / n), 1.0 - 1.0 / n)
             for n in windows]
    df = add_linear_scans(df, keys, specs)
    return df.withColumns({f"atr_{n}d": F.when(i >= n, F.col(f"_atr_{n}")) for n in windows}
                          ).drop(*seeds.keys(), *[s[0] for s in specs])


def add_atr_sma(df: DataFrame, period: int = 20, keys=SYMBOL, name: str = "atr_sma") -> DataFrame:
    """Position-sizing ATR: trailing mean of true range over ``period`` rows from
    row ``period`` on; earlier rows take the value of row ``period`` (back-fill).
    NULL throughout for a series of at most ``period`` rows."""
    df = add_true_range(df, keys)
    keys = keys_of(keys)
    tr = F.col("_tr")
    df = df.withColumn("_atr_raw", full(F.avg(tr), tr, period, keys))
    ahead = ordered(keys).rowsBetween(1, period)
    return df.withColumn(name, F.coalesce(
        F.col("_atr_raw"), F.first("_atr_raw", ignorenulls=True).over(ahead))).drop("_atr_raw")


def add_chaikin_ad(df: DataFrame, keys=SYMBOL) -> DataFrame:
    """Running sum of money-flow volume ``((c-l)-(h-c))/(h-l)*volume``; 0 on flat bars."""
    df, keys = _prep(df, keys)
    if "chaikin" in df.columns:
        return df
    h, l, c = F.col("high"), F.col("low"), F.col("close")
    mfv = F.when(h != l, ((c - l) - (h - c)) / (h - l) * F.col("volume")).otherwise(F.lit(0.0))
    return df.withColumn("chaikin", F.sum(mfv).over(running(keys)))


def add_chaikin_ad_normalized(df: DataFrame, keys=SYMBOL) -> DataFrame:
    """Chaikin A/D line divided by the series' total volume (NULL when that is 0)."""
    df = add_chaikin_ad(df, keys)
    keys = keys_of(keys)
    from tidemark.functions.series import whole
    total = F.sum(F.col("volume").cast("double")).over(whole(keys))
    return df.withColumn("chaikin_norm", F.try_divide(F.col("chaikin"), F.nullif(total, F.lit(0.0))))


def add_obv(df: DataFrame, keys=SYMBOL) -> DataFrame:
    """On-balance volume: first volume, then +volume on a rise and -volume on a fall."""
    df = add_neighbours(df, keys)
    keys = keys_of(keys)
    c, p, v = F.col("close"), F.col("_prev_close"), F.col("volume").cast("double")
    step = (F.when(F.col(POS) == 0, v).when(c > p, v).when(c < p, -v).otherwise(F.lit(0.0)))
    return df.withColumn("obv", F.sum(step).over(running(keys)))


def add_sma_cross_signal(df: DataFrame, short_win: int = 10, long_win: int = 20,
                         keys=SYMBOL) -> DataFrame:
    """``signal`` = 1 when the short SMA crosses strictly above the long SMA, -1 when
    strictly below, else 0 (also while an average is incomplete)."""
    df, keys = _prep(df, keys)
    c = F.col("close")
    df = df.withColumns({"_sma_s": full(F.avg(c), c, short_win, keys),
                         "_sma_l": full(F.avg(c), c, long_win, keys)})
    w = ordered(keys)
    s, l = F.col("_sma_s"), F.col("_sma_l")
    ps, pl = F.lag(s).over(w), F.lag(l).over(w)
    sig = F.when((ps < pl) & (s > l), 1).when((ps > pl) & (s < l), -1).otherwise(0)
    return df.withColumn("signal", sig.cast("int")).drop("_sma_s", "_sma_l")


FEATURE_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume", "close_open", "high_low",
    "macd", "macdsignal", "macdhist", "chaikin", "obv", "return_b1d",
    "return_b5d", "return_b5d_std", "vlm_5d_avg", "vlm_5d_std", "price_5d_sma",
    "price_5d_std", "price_5d_ewma", "rsi_5d", "atr_5d",
    "return_b10d", "return_b10d_std", "vlm_10d_avg", "vlm_10d_std", "price_10d_sma",
    "price_10d_std", "price_10d_ewma", "rsi_10d", "atr_10d",
    "return_b20d", "return_b20d_std", "vlm_20d_avg", "vlm_20d_std", "price_20d_sma",
    "price_20d_std", "price_20d_ewma", "rsi_20d", "atr_20d",
    "is_macd_gold", "is_macd_dead", "is_pricema_gold", "is_pricema_dead",
    "is_rsi5_gold", "is_rsi5_dead", "is_rsi10_gold", "is_rsi10_dead",
    "is_rsi20_gold", "is_rsi20_dead", "is_boll5_gold", "is_boll5_dead",
    "is_boll10_gold", "is_boll10_dead", "is_boll20_gold", "is_boll20_dead",
    "forward_move", "forward_change"]

# The 40 real-valued feature columns, in feature-table order.
REAL_FEATURES = [c for c in FEATURE_COLUMNS[2:]
                 if not c.startswith("is_") and c not in ("forward_move", "forward_change")]
FLAG_FEATURES = [c for c in FEATURE_COLUMNS if c.startswith("is_")]


def feature_table(bars: DataFrame, windows=DEFAULT_WINDOWS, keys=SYMBOL,
                  complete_only: bool = True) -> DataFrame:
    """All indicators and the label in one pass over each series.

    With the default windows a series of ``N`` bars keeps rows ``33..N-2``
    (the MACD warm-up and the unlabelled last bar are dropped).
    """
    keys = keys_of(keys)
    df = with_series_index(bars, keys)
    df = add_price_range(df)
    df = add_forward_label(df, keys=keys)
    df = add_rolling_return(df, windows, keys)
    df = add_rolling_volume(df, windows, keys)
    df = add_rolling_price(df, windows, keys)
    df = add_ewma(df, windows, keys)
    df = add_ma_cross_flags(df, 10, 20, keys)
    df = add_rsi(df, windows, keys)
    df = add_rsi_flags(df, windows, keys=keys)
    df = add_macd(df, keys=keys)
    df = add_macd_flags(df, keys)
    df = add_bollinger_flags(df, windows, keys=keys)
    df = add_atr_wilder(df, windows, keys)
    df = add_chaikin_ad(df, keys)
    df = add_obv(df, keys)
    cols = [c for c in FEATURE_COLUMNS if c not in ("symbol",)]
    out = df.select(*keys, *[c for c in cols if c in df.columns or c == "date"])
    if windows != DEFAULT_WINDOWS:
        extra = [c for c in df.columns if c not in out.columns and not c.startswith("_")
                 and not c.startswith("boll")]
        out = df.select(*out.columns, *extra)
    out = out.withColumn("volume", F.col("volume"))
    return out.dropna("any") if complete_only else out
