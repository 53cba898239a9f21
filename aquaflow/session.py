"""Spark session defaults and the locations jobs write to.

Jobs never invent machine-local folders: written tables go below the
session's table root and lineage checkpoints below the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: Session option naming the folder under which jobs write their tables.
OUTPUT_DIR_CONF = "spark.aquaflow.outputDir"


def build_session(master: str | None = None, app_name: str = "aquaflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs rely on.

    Timestamps are wall-clock values without a zone, so the session zone is
    fixed to UTC; adaptive execution re-plans joins and coalesces shuffle
    partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.aquaflow.outputDir`` when set, else the session's warehouse folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "aquaflow")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the written table ``name``."""
    return f"{output_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir``; only when the session has none, a folder
    below the table root is registered, so ``DataFrame.checkpoint`` and
    streaming progress land on the same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{output_root(spark)}/_checkpoints"
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def importable_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    Python UDFs and stateful pandas functions are unpickled on the workers,
    which import ``aquaflow``.  On a cluster the package is shipped with
    ``--py-files`` or installed; locally the workers get the package folder
    through the session's worker environment.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [root])
