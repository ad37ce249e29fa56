"""Spark session defaults for tidemark jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings tidemark relies on.

    UTC session time is required: tick buckets are UTC days and hours.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    prepare_session(spark)
    return spark


RUNTIME_CONF = {
    # Deep window plans with many NOT NULL columns make constraint inference
    # grow combinatorially in the optimizer; the filters it would add are
    # already explicit where they matter.
    "spark.sql.constraintPropagation.enabled": "false",
}


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings tidemark plans need to any session (also one
    the caller built)."""
    for k, v in RUNTIME_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Number of tasks for some rows; they are up to eight times smaller while cores would be idle."""
    return max(rows // rows_per_task, min(8 * rows // rows_per_task, spark.sparkContext.defaultParallelism)) + 1


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only when it is
    unset (a local session, as in tests) a fresh local folder is used.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir() if hasattr(
            spark.sparkContext, "getCheckpointDir") else None
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for tables written to cut lineage."""
    return os.path.join(checkpoint_dir(spark), name)


def written(table: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """``table`` as read back from ``out_dir/name``, or from a new folder beside the checkpoints."""
    spark = table.sparkSession
    path = os.path.join(out_dir or scratch_path(spark, uuid.uuid4().hex), name)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used where one intermediate feeds several branches of a plan (a ledger
    read by equity, drawdown and trade statistics): every branch then reads
    the written partitions instead of re-deriving them, and a lost executor
    re-reads them instead of replaying the lineage.  The hash partitioning
    of ``df`` is kept, so windows on the same keys need no new exchange.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
