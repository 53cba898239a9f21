"""Writing job outputs as Parquet tables below the session's table root.

Writing a stage and reading it back cuts the lineage: a lost executor then
recomputes from the stored table instead of from the raw telemetry, and later
stages scan the stored columns with pushed-down filters.

Every write takes a folder of its own, so jobs that run at the same time don't
meet, and rows returned by an earlier run stay readable.  No job deletes old
runs; :func:`read_written` finds the newest complete one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from aquaflow.session import table_path


def new_run_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's version of table ``name``; later runs sort last."""
    return f"{table_path(spark, name)}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows."""
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _complete_runs(spark: SparkSession, name: str) -> list[str]:
    """Folders of the table's finished runs, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path(spark, name)}/run-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().toString() for f in found or ())


def read_written(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete version of a table written by :func:`write_table`."""
    runs = _complete_runs(spark, name)
    if not runs:
        raise FileNotFoundError(f"no complete run of table {name}")
    return spark.read.parquet(runs[-1])
