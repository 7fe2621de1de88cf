"""Session settings and shared storage locations.

Jobs never pick machine-local scratch space on a cluster: anything written
between stages (stores, state, checkpoints, stream progress) goes below the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a private temporary folder, created once
per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "parlay", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are planned for.

    AQE coalesces small shuffles and splits skewed join partitions; the
    session time zone is pinned to UTC so timestamps render the same
    everywhere; the UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master and master.startswith("local"):
        # In local mode the executors live in the driver's JVM.
        conf["spark.driver.memory"] = "8g"
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a private temporary folder is created and
    registered; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jsc_dir.isDefined():
            root = jsc_dir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="parlay-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    For tables that several steps read. Unlike a cached table, it survives
    lost executors, and no other query is answered from it. Spark deletes
    its files once nothing refers to it, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint root, e.g. ``work_path(s, "stores", "prices")``."""
    return "/".join([checkpoint_root(spark), "parlay", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used path below the checkpoint root (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
