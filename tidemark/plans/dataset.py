"""Dataset jobs: feature table -> split, scaled, weighted dataset -> windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dataset as ds
from tidemark.operators.indicators import REAL_FEATURES
from tidemark.plans.features import load_features
from tidemark.sources.tables import read_table


def load_spec(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Feature -> method from the ``feature_spec`` table (a small configuration table)."""
    rows = read_table(spark, data_dir, "feature_spec").select("feature", "method").collect()
    return ds.spec_methods([(r["feature"], r["method"]) for r in rows])


def load_model_config(spark: SparkSession, data_dir: str, model: str) -> dict:
    """One experiment of the ``model_grid`` table as a plain dict."""
    rows = read_table(spark, data_dir, "model_grid").filter(F.col("model") == model).collect()
    if not rows:
        raise KeyError(f"no model {model!r} in model_grid")
    return rows[0].asDict(recursive=True)


def load_model_grid(spark: SparkSession, data_dir: str) -> list[dict]:
    rows = read_table(spark, data_dir, "model_grid").collect()
    return [r.asDict(recursive=True) for r in rows]


def load_dataset(spark: SparkSession, data_dir: str, splits=(2, 1, 1), bins=None,
                 max_weight: float = 1.0) -> DataFrame:
    return ds.make_dataset(load_features(spark, data_dir), load_spec(spark, data_dir),
                           splits, bins, max_weight)


def build_training_dataset(spark: SparkSession, data_dir: str, splits=(2, 1, 1), bins=None,
                           max_weight: float = 1.0) -> DataFrame:
    """Chronologically split, scaled and weighted dataset with a role column."""
    return load_dataset(spark, data_dir, splits, bins, max_weight)


def write_dataset(dataset: DataFrame, stats: DataFrame, out_dir: str) -> None:
    """Store the dataset partitioned by role and its fitted statistics per symbol."""
    dataset.write.mode("overwrite").partitionBy("role").parquet(f"{out_dir}/dataset")
    stats.write.mode("overwrite").parquet(f"{out_dir}/fitted_statistics")


def run_make_dataset(spark: SparkSession, data_dir: str, out_dir: str, splits=(2, 1, 1),
                     bins=None, max_weight: float = 1.0) -> DataFrame:
    """Validate the spec, write the dataset and statistics; return the split summary."""
    features = load_features(spark, data_dir)
    methods = load_spec(spark, data_dir)
    data = ds.make_dataset(features, methods, splits, bins, max_weight)
    write_dataset(data, ds.fitted_statistics(features, methods, splits), out_dir)
    return split_summary_of(spark.read.parquet(f"{out_dir}/dataset"))


def chrono_split(spark: SparkSession, data_dir: str, splits=(2, 1, 1)) -> DataFrame:
    """Role of each feature row by position in its symbol's date order."""
    return ds.chrono_split(load_features(spark, data_dir), splits).select("symbol", "date", "role")


def standard_scale(spark: SparkSession, data_dir: str, cols=tuple(REAL_FEATURES)) -> DataFrame:
    """Original and train-standardised value per symbol, date and real feature."""
    df = ds.chrono_split(load_features(spark, data_dir))
    return ds.standard_scale_long(df, cols)


def sample_weights(spark: SparkSession, data_dir: str, bins: int = 5,
                   max_weight: float = 5.0) -> DataFrame:
    """Training weight per feature row from binned absolute next-bar change."""
    df = ds.chrono_split(load_features(spark, data_dir))
    return ds.sample_weights(df, bins, max_weight).select("symbol", "date", "role", "sample_weight")


def sequence_windows(spark: SparkSession, data_dir: str, seq_len: int = 20) -> DataFrame:
    """Stride-one windows per symbol and role labelled by their last row."""
    return ds.sequence_windows(load_dataset(spark, data_dir), seq_len)


def feature_group_windows(spark: SparkSession, data_dir: str, model: str = "improved_rnn"
                          ) -> DataFrame:
    """Model inputs split into the model's named feature groups."""
    cfg = load_model_config(spark, data_dir, model)
    return ds.feature_group_windows(load_dataset(spark, data_dir), cfg["seq_len"],
                                    cfg["feature_groups"])


def batch_examples(spark: SparkSession, data_dir: str, batch_size: int = 128, seed: int = 0
                   ) -> DataFrame:
    """Seeded shuffle of the windows into training batches per role."""
    return ds.batch_examples(sequence_windows(spark, data_dir), batch_size, seed)


def split_summary_of(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("symbol", "role").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.avg("forward_move").alias("positive_rate"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date, rows and positive rate per symbol and role."""
    return split_summary_of(load_dataset(spark, data_dir))


def weight_distribution(spark: SparkSession, data_dir: str, bins: int = 5,
                        max_weight: float = 5.0) -> DataFrame:
    """Rows and percentage at each sample weight per role, over all symbols."""
    from pyspark.sql import Window
    data = load_dataset(spark, data_dir, bins=bins, max_weight=max_weight)
    counts = data.groupBy("role", "sample_weight").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("role"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("rows") / total)


def features_by_method_of(spec: DataFrame) -> DataFrame:
    return (spec.filter(F.col("method").isNotNull()).groupBy("method")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("feature")).alias("features")))


def features_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and sorted names of the features per processing method."""
    return features_by_method_of(read_table(spark, data_dir, "feature_spec"))


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and val rows of the dataset under one role ``trainval``."""
    data = load_dataset(spark, data_dir)
    return (data.filter(F.col("role").isin("train", "val"))
            .select("symbol", "date", F.lit("trainval").alias("role")))


FEATURES_BY_METHOD_SQL = """
SELECT method, count(*) AS n, list_sort(list(feature)) AS features
FROM feature_spec WHERE method IS NOT NULL GROUP BY method
"""
