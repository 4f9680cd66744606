"""Spark session settings and the shared working folder.

The jobs are plain DataFrame plans; these settings only size shuffles, turn on
adaptive execution (runtime re-planning, skew splitting, size-checked broadcast
joins) and fix the session time zone, since match dates and arrival times are UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings applied by ``build_session``. A cluster deployment passes its own master
# and partition counts; everything else here is safe at any scale.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A dimension side is broadcast only when its measured size is below this bound;
    # larger sides fall back to a shuffled join on their own.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WAREHOUSE_CONF = "creasework.warehouse.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "creasework", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for written tables and checkpoints.

    Order: the ``creasework.warehouse.dir`` setting, then the session's checkpoint
    folder (``spark.checkpoint.dir``). Only a local-mode session with neither set gets
    a fresh folder of its own, which is then also made its checkpoint folder.
    """
    conf = spark.conf
    configured = conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="creasework-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(WAREHOUSE_CONF, folder)
    return folder


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder, unique to one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write a frame under the shared folder and return it as read back: later steps neither compute it again nor lose
    it with an executor, and the planner knows its size."""
    folder = new_run_dir(df.sparkSession, kind)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
