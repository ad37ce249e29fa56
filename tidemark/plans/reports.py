"""Result files, experiment summaries and comparison tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.dataset import load_model_grid
from tidemark.plans.scores import model_evaluation
from tidemark.sources import results as res
from tidemark.sources.tables import read_table


def _cells(spark, data_dir):
    return read_table(spark, data_dir, "result_cells")


def read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every run with symbol, role and strategy parsed from the file name."""
    return res.with_parsed_names(_cells(spark, data_dir)).select(
        "symbol", "role", "strategy", "run_ts", "name", "value")


def latest_backtest_results(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    """Cells of the latest run of each result file."""
    return res.latest_runs(_cells(spark, data_dir), overwrite).select("file_name", "name", "run_ts", "value")


def strategy_comparison_of(latest: DataFrame) -> DataFrame:
    df = res.with_parsed_names(latest).filter(F.col("name").isin(res.COMPARED_METRICS))
    num, keep = res.metric_number(F.col("value"))
    return df.filter(keep).select("strategy", "symbol", "role", F.col("name").alias("metric"),
                                  num.alias("value"))


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of the compared numeric metrics of the current result files."""
    return strategy_comparison_of(res.latest_runs(_cells(spark, data_dir)))


# Column of each strategy in side-by-side tables.
STRATEGY_COLUMNS = {
    "buy & hold": "buy_hold", "SMA+SimplePosition": "sma_simple", "Model+SimplePos": "model_simple",
    "Model+AtrPos": "model_atr", "Model+AtrPos+AdjustSize": "model_atr_adjust", "Model+AtrPos+SLTP": "model_atr_sltp"}

SETTINGS = ["init_cash", "commission", "risk_ratio", "n_atr", "signal_strength_scale", "down_threshold",
            "up_threshold", "allow_scale_in", "stop_loss", "take_profit", "adjust_size_by_proba", "short_win",
            "long_win"]


def side_by_side(rows: DataFrame, key: str) -> DataFrame:
    """One row per symbol, role and ``key``, one column of values per strategy."""
    wide = rows.filter(F.col("strategy").isin(*STRATEGY_COLUMNS)).groupBy("symbol", "role", key).pivot(
        "strategy", list(STRATEGY_COLUMNS)).agg(F.first("value"))
    return wide.select("symbol", "role", key, *(F.col(f"`{s}`").alias(c) for s, c in STRATEGY_COLUMNS.items()))


def align_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current result files of each symbol and role: one metric per row, one column per strategy."""
    cells = res.with_parsed_names(res.latest_runs(_cells(spark, data_dir)))
    return side_by_side(cells.filter(~F.col("name").startswith("_")).withColumnRenamed("name", "metric"), "metric")


def _plain(name: str, kind: str):
    """A setting as text: true or false, or a plain decimal without trailing zeros."""
    if kind == "boolean":
        return F.col(name).cast("string")
    return F.regexp_replace(F.col(name).cast("decimal(38,12)").cast("string"), r"\.?0+$", "")


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time, configuration and metrics of each symbol and role, one column per strategy."""
    cells = res.with_parsed_names(res.latest_runs(_cells(spark, data_dir)))
    files = cells.select("symbol", "role", "strategy", "run_ts").distinct()
    runs = files.select("symbol", "role", "strategy", F.lit("00_run_ts").alias("key"),
                        F.date_format("run_ts", "yyyy-MM-dd HH:mm:ss").alias("value"))
    grid = read_table(spark, data_dir, "strategy_grid")
    kinds = dict(grid.dtypes)
    grid = grid.groupBy("strategy", "role").agg(F.max_by(F.struct(*SETTINGS), "config_id").alias("s")).select(
        "strategy", "role", "s.*")
    settings = grid.select("strategy", "role", F.explode(F.array(*(F.struct(
        F.lit(f"01_{n}").alias("key"), _plain(n, kinds[n]).alias("value")) for n in SETTINGS))).alias("s"))
    settings = files.join(settings, ["strategy", "role"]).select("symbol", "role", "strategy", "s.key", "s.value")
    number = F.create_map(*(F.lit(x) for k, n in enumerate(res.METRIC_NAMES) for x in (n, f"{11 + k}_{n}")))
    metrics = cells.filter(F.col("name").isin(res.METRIC_NAMES)).select(
        "symbol", "role", "strategy", F.element_at(number, F.col("name")).alias("key"), "value")
    return side_by_side(runs.union(settings).union(metrics).filter("value is not null"), "key")


def write_by_role(table: DataFrame, path: str) -> None:
    """Store a side-by-side table as Parquet, one folder per role."""
    table.write.mode("overwrite").partitionBy("role").parquet(path)


def export_results_json_of(latest: DataFrame) -> DataFrame:
    order = F.create_map(*[x for k, n in enumerate(res.METRIC_NAMES) for x in (F.lit(n), F.lit(k))])
    df = res.with_parsed_names(latest).filter(~F.col("name").startswith("_"))
    rank = F.coalesce(F.element_at(order, F.col("name")), F.lit(len(res.METRIC_NAMES)))
    grouped = df.groupBy("symbol", "role", "strategy").agg(
        F.max("run_ts").alias("run_ts"),
        F.array_sort(F.collect_list(F.struct(rank.alias("k"), F.col("name"), F.col("value")))).alias("_c"))
    entries = F.transform("_c", lambda s: F.struct(s["name"].alias("key"), s["value"].alias("value")))
    return grouped.select("symbol", "role", "strategy", "run_ts",
                          F.to_json(F.map_from_entries(entries)).alias("metrics_json"))


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document of current public metrics per symbol, role and strategy."""
    return export_results_json_of(res.latest_runs(_cells(spark, data_dir)))


def write_results_json(docs: DataFrame, path: str) -> None:
    """One JSON file per symbol, role and strategy (a partition each)."""
    (docs.repartition("symbol", "role", "strategy").write.mode("overwrite")
     .partitionBy("symbol", "role", "strategy").json(path))


def _num_text(c):
    return F.col(c).cast("string")


# Columns of the summary; models outside this list follow by name.
MODEL_ORDER = ["baseline", "no_regularization", "longer_window", "smaller_layer_32", "larger_layer_128",
               "double_layers_32", "improved_rnn", "impv_rnn_longer_win"]


def model_summary_of(grid: list[dict], evaluation: DataFrame, spark: SparkSession) -> DataFrame:
    """Flattened configuration rows and ``metric#role`` rows, one text column per model."""
    known = [g["model"] for g in grid]
    names = [m for m in MODEL_ORDER if m in known] + sorted(set(known) - set(MODEL_ORDER))
    rows = []
    for g in grid:
        groups = ", ".join(f"{x['group']} has {len(x['features'])} {x['mode']} feats"
                           for x in g["feature_groups"])
        cfg = [("seq_len", g["seq_len"]), ("rnn_units", ",".join(map(str, g["rnn_units"]))),
               ("dense_units", ",".join(map(str, g["dense_units"]))), ("l2", g["l2"]),
               ("epochs", g["epochs"]), ("patience", g["patience"]), ("batch_size", g["batch_size"]),
               ("feature_group", groups)]
        for k, (key, v) in enumerate(cfg):
            rows.append((k, key, g["model"], v if isinstance(v, str) else repr(v)))
    config = spark.createDataFrame(rows, "k int, key string, model string, value string")
    metric_rows = evaluation.select(
        "model", F.explode(F.array(
            F.struct(F.concat(F.lit("AUC#"), F.col("role")).alias("key"), _num_text("auc").alias("value")),
            F.struct(F.concat(F.lit("score_stddev#"), F.col("role")).alias("key"),
                     _num_text("score_std").alias("value")))).alias("m"))
    metric_rows = metric_rows.select(F.lit(100).alias("k"), "m.key", "model", "m.value")
    allrows = config.unionByName(metric_rows)
    wide = allrows.groupBy("key").pivot("model", names).agg(F.first("value"))
    return wide.select("key", *names)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide comparison of the model experiments."""
    return model_summary_of(load_model_grid(spark, data_dir), model_evaluation(spark, data_dir), spark)


def compare_models_of(summary: DataFrame) -> DataFrame:
    models = [c for c in summary.columns if c != "key"]
    long = summary.filter(F.col("key").contains("#")).unpivot("key", models, "model", "text")
    return long.filter(F.col("text").isNotNull()).select(
        "model", F.substring_index("key", "#", 1).alias("metric"),
        F.substring_index("key", "#", -1).alias("role"), F.col("text").cast("double").alias("value"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of model metrics from the wide model summary."""
    return compare_models_of(model_summary(spark, data_dir))


LATEST_BACKTEST_RESULTS_SQL = """
SELECT file_name, name, run_ts, value FROM result_cells c
WHERE run_ts = (SELECT max(run_ts) FROM result_cells d WHERE d.file_name = c.file_name)
"""

READ_RESULT_FILES_SQL = """
SELECT split_part(file_name, '_', 1) AS symbol, split_part(file_name, '_', 2) AS role,
       regexp_replace(substr(file_name, length(split_part(file_name, '_', 1)) + length(split_part(file_name, '_', 2)) + 3),
                      '_result\\.csv$', '') AS strategy,
       run_ts, name, value
FROM result_cells
"""

# The compared metrics of the current files, read as numbers: the text before
# 'days' (if any), trimmed; 'nan' is NULL, other text that is not a number is dropped.
STRATEGY_COMPARISON_SQL = f"""
WITH l AS ({LATEST_BACKTEST_RESULTS_SQL}),
f AS (SELECT split_part(file_name, '_', 1) AS symbol, split_part(file_name, '_', 2) AS role,
             regexp_replace(substr(file_name, length(split_part(file_name, '_', 1))
                                   + length(split_part(file_name, '_', 2)) + 3), '_result\\.csv$', '') AS strategy,
             name, trim(CASE WHEN strpos(value, 'days') > 0 THEN split_part(value, 'days', 1) ELSE value END) AS head
      FROM l WHERE name IN ({", ".join("'" + n + "'" for n in res.COMPARED_METRICS)})),
n AS (SELECT *, TRY_CAST(head AS DOUBLE) AS num FROM f)
SELECT strategy, symbol, role, name AS metric,
       CASE WHEN lower(head) = 'nan' OR isnan(num) THEN NULL ELSE num END AS value
FROM n WHERE num IS NOT NULL OR lower(head) = 'nan'
"""
