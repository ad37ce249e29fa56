import datetime as dt

from tests.frames import data_dir
from tidemark.plans import reports
from tidemark.sources import results as res
from tidemark.sources.tables import read_table


def _cells(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    rows = [("AB_val_buy & hold_result.csv", t1, "Sharpe Ratio", "1.5"),
            ("AB_val_buy & hold_result.csv", t1, "SQN", "2"),
            ("AB_val_buy & hold_result.csv", t2, "Sharpe Ratio", "nan"),
            ("AB_val_buy & hold_result.csv", t2, "Max. Drawdown Duration", "12 days 00:00:00"),
            ("AB_val_buy & hold_result.csv", t2, "Profit Factor", "inf"),
            ("AB_val_buy & hold_result.csv", t2, "Win Rate [%]", "NaT"),
            ("AB_val_buy & hold_result.csv", t2, "_trades", "Size EntryBar\n1 2"),
            ("CD_test_Model+AtrPos+SLTP_result.csv", t1, "Start", "2020-01-01 00:00:00")]
    return spark.createDataFrame(rows, "file_name string, run_ts timestamp, name string, value string")


def test_latest_run_replaces_the_whole_file(spark):
    latest = res.latest_runs(_cells(spark)).collect()
    names = {(r["file_name"][:2], r["name"]) for r in latest}
    assert ("AB", "SQN") not in names and ("AB", "Sharpe Ratio") in names and ("CD", "Start") in names
    assert {r["file_name"][:2] for r in res.latest_runs(_cells(spark), overwrite=True).collect()} == {"AB"}


def test_comparison_parses_values(spark):
    got = {r["metric"]: r["value"] for r in reports.strategy_comparison_of(res.latest_runs(_cells(spark))).collect()}
    assert got == {"Sharpe Ratio": None, "Max. Drawdown Duration": 12.0, "Profit Factor": float("inf")}
    parsed = res.with_parsed_names(_cells(spark)).select("symbol", "role", "strategy").distinct().collect()
    assert {tuple(r) for r in parsed} == {("AB", "val", "buy & hold"), ("CD", "test", "Model+AtrPos+SLTP")}


def test_json_export_drops_private_entries(spark):
    docs = reports.export_results_json_of(res.latest_runs(_cells(spark))).collect()
    ab = [d for d in docs if d["symbol"] == "AB"][0]["metrics_json"]
    assert "_trades" not in ab and '"Max. Drawdown Duration":"12 days 00:00:00"' in ab


RESULT_CELLS = "file_name string, run_ts timestamp, name string, value string"


def test_side_by_side_tables_show_the_latest_run(spark, tmp_path):
    """Result cells made up for the test: two strategies, one of them run twice."""
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 3, 4, 5)
    one, two = "AB_val_buy & hold_result.csv", "AB_val_Model+AtrPos_result.csv"
    cells = [(one, old, "SQN", "1"), (one, old, "# Trades", "9"), (one, new, "SQN", "nan"), (two, old, "SQN", "2.50"), (two, old, "_trades", "x")]
    spark.createDataFrame(cells, RESULT_CELLS).write.parquet(str(tmp_path / "result_cells.parquet"))
    read_table(spark, data_dir(), "strategy_grid").write.parquet(str(tmp_path / "strategy_grid.parquet"))
    got = reports.align_results(spark, str(tmp_path)).collect()
    assert [(r.metric, r.buy_hold, r.model_atr, r.sma_simple) for r in got] == [("SQN", "nan", "2.50", None)]
    got = {r.key: (r.buy_hold, r.model_atr) for r in reports.strategy_summary(spark, str(tmp_path)).collect()}
    assert got["00_run_ts"] == ("2024-01-02 03:04:05", "2024-01-01 00:00:00") and got["37_SQN"] == ("nan", "2.50")
    assert got["01_init_cash"] == ("1000000", "1000000") and "28_# Trades" not in got


def test_an_older_run_never_replaces_a_newer_one(spark, tmp_path):
    path, at = str(tmp_path / "stored"), lambda day: dt.datetime(2024, 1, day)
    for day, value in ((2, "b"), (1, "a"), (3, "c"), (2, "b")):
        res.replace_experiments(spark, spark.createDataFrame([("f", at(day), "SQN", value)], RESULT_CELLS), path)
        spark.catalog.refreshByPath(path)
    assert [(r.value, r.run_ts) for r in spark.read.parquet(path).collect()] == [("c", at(3))]
