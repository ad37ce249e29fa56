import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.bars import walk_frame
from tidemark.operators import dataset as ds
from tidemark.operators import indicators as ind


@pytest.mark.parametrize("n,splits,sizes", [(11, (2, 1, 1), (5, 2, 4)), (90, (7, 1.5, 1.5), (62, 13, 15))])
def test_split_sizes(spark, n, splits, sizes):
    assert ds.split_sizes(n, splits) == sizes
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=k)) for k in range(n)]
    df = ds.chrono_split(spark.createDataFrame(rows, "symbol string, date date"), splits)
    counts = {r["role"]: r["count"] for r in df.groupBy("role").count().collect()}
    assert (counts.get("train", 0), counts.get("val", 0), counts.get("test", 0)) == sizes


def test_sample_weight_bins(spark):
    # Train range of |change| is 0..10; val rows probe the bins and the clamp.
    xs = [(0.0, "train"), (10.0, "train"), (0.0, "val"), (1.9, "val"), (2.0, "val"), (9.0, "val"),
          (10.0, "val"), (25.0, "val")]
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=k), x, r) for k, (x, r) in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, date date, forward_change double, role string")
    got = [r["sample_weight"] for r in ds.sample_weights(df, 5, 5).orderBy("date").collect()]
    assert got[2:] == [1, 1, 2, 5, 5, 5]
    assert [r["sample_weight"] for r in ds.sample_weights(df, 5, 1).collect()] == [1.0] * 8


def test_window_checksum(spark):
    # Eleven rows where every column holds t: each window's last step sums to
    # minus the label and to 100 times the weight.
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=t), "train", t, t, t, t, t, t, -6 * t, 0.06 * t)
            for t in range(1, 12)]
    df = spark.createDataFrame(rows, "symbol string, date date, role string, A1 int, A2 int, A3 int, "
                                     "B1 int, B2 int, C1 int, forward_move int, sample_weight double")
    groups = [{"group": "G1", "mode": "window", "features": ["A1", "C1"]},
              {"group": "G2", "mode": "last", "features": ["A2", "A3", "B1", "B2"]}]
    w = ds.feature_group_windows(df, 3, groups).orderBy("date").collect()
    assert len(w) == 9
    assert w[0]["G1"] == [[1, 1], [2, 2], [3, 3]] and w[0]["G2"] == [3, 3, 3, 3]
    assert w[0]["label"] == -18 and abs(w[0]["weight"] - 0.18) < 1e-12
    for r in w:
        last_step = sum(r["G1"][-1]) + sum(r["G2"])
        assert last_step == -r["label"]
        assert abs(last_step - 100 * r["weight"]) < 1e-9
    with pytest.raises(ds.SpecError):
        ds.feature_group_windows(df, 3, [{"group": "bad", "mode": "last", "features": ["forward_move"]}])


def test_batches_are_full_except_last(spark):
    rows = [("A", "train", dt.date(2020, 1, 1) + dt.timedelta(days=k)) for k in range(1000)]
    df = spark.createDataFrame(rows, "symbol string, role string, date date")
    b1 = ds.batch_examples(df, 128, seed=3)
    sizes = sorted((r["batch"], r["count"]) for r in b1.groupBy("batch").count().collect())
    assert [s for _, s in sizes] == [128] * 7 + [104]
    b2 = {(r["date"], r["batch"]) for r in ds.batch_examples(df, 128, seed=3).collect()}
    assert b2 == {(r["date"], r["batch"]) for r in b1.collect()}


def test_dataset_scaling_uses_train_only(spark):
    feats = ind.feature_table(walk_frame(spark, 200, seed=11))
    methods = {"close": "LOG_SCALING", "rsi_5d": "SCALING", "is_macd_gold": "COPY",
               "forward_move": "COPY", "forward_change": "USER_DEFINE"}
    a = ds.make_dataset(feats, methods, bins=5, max_weight=5)
    # Changing val and test rows must not move any train value.
    changed = feats.withColumn("close", F.when(F.col("date") > "2024-05-01", F.col("close") * 3)
                               .otherwise(F.col("close")))
    b = ds.make_dataset(changed, methods, bins=5, max_weight=5)
    ta = {r["date"]: r for r in a.filter("role = 'train'").collect()}
    tb = {r["date"]: r for r in b.filter("role = 'train'").collect()}
    assert ta == tb
    train = a.filter("role = 'train'").agg(F.avg("close"), F.stddev_pop("close")).first()
    assert abs(train[0]) < 1e-9 and abs(train[1] - 1) < 1e-9
    assert a.columns == ["symbol", "date", "role", "close", "rsi_5d", "is_macd_gold", "forward_move",
                         "sample_weight"]
    with pytest.raises(ds.SpecError):
        ds.make_dataset(feats, {"nope": "SCALING"})
