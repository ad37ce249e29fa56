import math

import numpy as np
import pytest

from tests.bars import day
from tidemark.operators import explore as ex
from tidemark.operators import research as rs
from tidemark.plans import research, scores
from tidemark.sources.ticks import bar_revisions

SCORED = "model string, symbol string, role string, date date, pred_up_proba double, return_b1d double"


def shifted(s, r, k):
    n = len(s)
    return sum(s[(i - 1 + k) % n] * r[i] for i in range(1, n))


@pytest.mark.parametrize("block", [4, 7, 1 << 14])
def test_timing_against_every_shift(spark, block):
    rng = np.random.default_rng(3)
    series = {"A": ([1, 0, -1, 1], [9.0, 0.3, -0.2, 0.1]), "one": ([1], [0.5]), "two": ([1, -1], [0.1, 0.2]),
              "long": (rng.integers(-1, 2, 30).tolist(), rng.normal(0, 0.01, 30).tolist()),
              "flat": ([0] * 9, [0.1] * 9)}
    rows = [("m", name, "val", day(i), s[i], r[i]) for name, (s, r) in series.items() for i in range(len(s))]
    df = spark.createDataFrame(rows[::-1], "model string, symbol string, role string, date date, signal int, return_b1d double")
    got = {r["symbol"]: r for r in rs.timing_significance(df, block=block).collect()}
    assert set(got) == set(series) - {"one"}
    for name, row in got.items():
        s, r = series[name]
        totals = [shifted(s, r, k) for k in range(len(s))]
        assert row["rows"] == len(s)
        assert row["gross_total"] == pytest.approx(totals[0], abs=1e-12)
        assert row["chance_total"] == pytest.approx(np.mean(totals[1:]), abs=1e-12)
        assert row["p_value"] == pytest.approx((1 + sum(t >= totals[0] - 1e-9 for t in totals[1:])) / len(s))
    assert got["A"]["p_value"] == 0.5


def test_threshold_pairs_match_a_loop(spark):
    rng = np.random.default_rng(5)
    cuts, rows, series = (0.3, 0.35, 0.4), [], {}
    for role, symbols in (("val", "AB"), ("test", "AC")):
        for symbol in symbols:
            p, r = rng.choice([0.28, 0.3, 0.33, 0.35, 0.38, 0.4, 0.45], 25), rng.normal(0, 0.02, 25)
            series[role, symbol] = p, r
            rows += [("m", symbol, role, day(i), float(p[i]), float(r[i])) for i in range(25)]
    rows.append(("m", "single", "test", day(0), 0.5, 1.0))

    def total(p, r, down, up):
        held = [1 if x >= up else -1 if x <= down else 0 for x in p]
        return sum(held[i - 1] * r[i] - (0.002 * abs(held[i - 1] - held[i - 2]) if i > 1 else 0) for i in range(1, len(p)))

    results = rs.threshold_results(spark.createDataFrame(rows, SCORED), cuts)
    got = {(r["role"], r["down"], r["up"]): r["net"] for r in results.collect()}
    want = {(role, d, u): np.mean([total(*series[k], d, u) for k in series if k[0] == role])
            for role in ("val", "test") for d in cuts for u in cuts if d <= u}
    assert got == pytest.approx(want)
    best = rs.best_thresholds(results).first()
    down, up = min((-v, k[1:]) for k, v in want.items() if k[0] == "val")[1]
    assert (best["down"], best["up"], best["test_symbols"]) == (down, up, 2)
    assert best["test_net"] == pytest.approx(want["test", down, up])
    assert best["test_hold"] == pytest.approx(np.mean([sum(series["test", s][1][1:]) for s in "AC"]))


def test_equal_results_take_the_smallest_pair_and_no_test_rows_give_null(spark):
    rows = [("m", "A", "val", day(i), 0.9, 0.01) for i in range(5)]
    best = rs.best_thresholds(rs.threshold_results(spark.createDataFrame(rows, SCORED), (0.3, 0.35))).first()
    assert (best["down"], best["up"], best["test_net"], best["test_hold"], best["test_symbols"]) == (0.3, 0.3, None, None, 0)


def test_portfolio_of_two_symbols(spark):
    rows = [("m", "val", "A", day(0), None, None, 0.5), ("m", "val", "A", day(1), 1, math.log(1.1), math.log(1.1)),
            ("m", "val", "B", day(1), 0, 0.0, math.log(0.9)), ("m", "val", "A", day(2), -1, math.log(0.5), math.log(2))]
    got = rs.portfolio_returns(spark.createDataFrame(
        rows, "model string, role string, symbol string, date date, held int, net double, return_b1d double"))
    a, b = (r.asDict() for r in got.orderBy("date").collect())
    assert (a["symbols"], a["longs"], a["shorts"], b["symbols"], b["shorts"]) == (2, 1, 0, 1, 1)
    assert [a["daily_return"], a["hold_return"], a["value"], a["drawdown"]] == pytest.approx([0.05, 0, 1.05, 0])
    assert [b["value"], b["hold_value"], b["drawdown"]] == pytest.approx([0.525, 2, 0.5])


def test_tenths_of_tied_scores_differ_by_at_most_one_row(spark):
    rows = [("m", "val", f"S{i:02}", day(0), 0.5 if i < 15 else i / 20, float(i % 4), i % 2, 1.0) for i in range(23)]
    rows.append(("m", "val", "unlabelled", day(0), 0.1, 1.0, None, None))
    got = rs.score_return_profile(spark.createDataFrame(
        rows, "model string, role string, symbol string, date date, pred_up_proba double, close double, "
              "forward_move int, forward_change double")).orderBy("tenth").collect()
    in_order = sorted(rows[:23], key=lambda r: (r[4], r[2]))
    for r in got:
        own = [x for i, x in enumerate(in_order) if 10 * i // 23 + 1 == r["tenth"]]
        gains = [x[7] / x[5] for x in own if x[5]]
        assert (r["rows"], r["min_score"], r["max_score"]) == (len(own), own[0][4], own[-1][4])
        assert r["up_rate"] == pytest.approx(np.mean([x[6] for x in own]))
        assert r["mean_return"] == (pytest.approx(np.mean(gains)) if gains else None)
    assert sum(r["rows"] for r in got) == 23


def test_drift_from_train(spark):
    rows = [("S", "train", float(x), 7.0) for x in (1, 2, 3, 4)] + [("S", "val", float(x), 8.0) for x in (3, 4, 5, 5)] \
        + [("no train", "val", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, role string, x double, flat double")
    got = {(r["symbol"], r["feature"], r["role"]): r for r in ex.feature_drift(df, ["x", "flat"]).collect()}
    assert set(got) == {("S", "x", "val"), ("S", "flat", "val")}
    x, flat = got["S", "x", "val"], got["S", "flat", "val"]
    assert (x["rows"], x["ks"], x["outside"]) == (4, 0.5, 0.5)
    assert x["mean_shift"] == pytest.approx((4.25 - 2.5) / np.std([1, 2, 3, 4]))
    assert (flat["mean_shift"], flat["ks"], flat["outside"]) == (None, 1.0, 1.0)


def test_pooled_correlation_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(1e9, 1, 200)
    table = np.stack([x, x + rng.normal(0, 1, 200), -x, np.full(200, 0.1)], 1)
    df = spark.createDataFrame([tuple(map(float, r)) for r in table] + [(None, 1.0, 1.0, 1.0)],
                               "a double, b double, c double, d double")
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in ex.pooled_correlation(df, list("abcd")).collect()}
    want = np.corrcoef(table[:, :3].T)
    assert [got[a, b] for a in "abc" for b in "abc"] == pytest.approx(want.ravel().tolist(), abs=1e-6)
    assert all(got[a, "d"] is None and got["d", a] is None for a in "abcd")
    assert all(r["r"] is None for r in ex.pooled_correlation(df.limit(1), ["a", "b"]).collect())


def test_a_late_trade_changes_only_the_final_bar(spark):
    ticks = spark.sql("""SELECT * FROM VALUES
        (1, 'A', timestamp'2024-01-01 10:00:00Z', timestamp'2024-01-01 10:00:01Z', 10.0D, 5L),
        (2, 'A', timestamp'2024-01-01 23:00:00Z', timestamp'2024-01-02 00:00:00Z', 12.0D, 7L),
        (3, 'B', timestamp'2024-01-01 09:00:00Z', timestamp'2024-01-03 00:00:00Z', 1.0D, 1L)
        AS t(tick_id, symbol, trade_ts, recv_ts, price, qty)""")
    a, b = bar_revisions(ticks).orderBy("symbol").collect()
    assert (a["close"], a["volume"], a["known_close"], a["known_high"], a["known_volume"], a["late_trades"]) \
        == (12.0, 12, 10.0, 10.0, 5, 1)
    assert (b["open"], b["known_open"], b["known_low"], b["known_volume"], b["late_trades"]) == (1.0, None, None, 0, 1)


def test_result_tables_are_written(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    for job, name, keys in ((scores.vector_backtest, "vector_backtest", ["model", "symbol", "date"]),
                            (research.next_open_orders, "orders", ["model", "symbol"])):
        got = job(spark, data, out_dir=str(tmp_path)).orderBy(*keys).collect()
        assert got and got == spark.read.parquet(str(tmp_path / name)).orderBy(*keys).collect()
    research.tuned_thresholds(spark, data, out_dir=str(tmp_path))
    pairs = spark.read.parquet(str(tmp_path / "threshold_results"))
    assert {r["count"] for r in pairs.groupBy("model", "role").count().collect()} == {66}
