"""Operator commands applied continuously to the status table.

Each micro-batch is validated and replayed, in arrival order, on top of the
status table as left by the previous batch, with the same rules as the
batch job (a patch to a building unknown at that moment is rejected).
Outputs are stored per batch id below the job folder: the status table
version, the alerts, the quarantined commands and the applied command ids.
A batch replayed after a restart recomputes from the previous version and
overwrites its own outputs, so every command id is applied and alerted
exactly once; a retried delivery whose id was applied in an earlier batch is
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaflow.operators import commands as cm
from aquaflow.sources.versions import read_parts, write_parts
from aquaflow.streaming.sources import run_to_end


STATE_SCHEMA = T.StructType([T.StructField("id_house", T.LongType()), T.StructField("unom", T.LongType()),
                             T.StructField("status_incident", T.StringType()), T.StructField("house_health", T.StringType())])
ALERT_SCHEMA = T.StructType([T.StructField("command_id", T.LongType()), T.StructField("id_house", T.LongType())]
                            + [T.StructField(c, T.StringType()) for c in ("address", "subject", "health_text", "incident_text")])
APPLIED_SCHEMA = T.StructType([T.StructField("command_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored rows of all batches, with their ``batch_id``."""
    return read_parts(spark, path, "batch_id", T.StructType([*schema, T.StructField("batch_id", T.LongType())]))


def _write(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Replace the batch's rows, which may be none, and return them as stored."""
    this = F.lit(batch_id).cast("long")
    write_parts(df.withColumn("batch_id", this), path, "batch_id", df.sparkSession.range(1).select(this))
    return _read(df.sparkSession, path, df.schema).filter(F.col("batch_id") == batch_id).drop("batch_id")


def _latest_state(spark: SparkSession, work_dir: str, before: int | None = None) -> DataFrame | None:
    """The status table as left by the latest batch (before one); None if no batch left one."""
    stored = _read(spark, f"{work_dir}/status", STATE_SCHEMA)
    if before is not None:
        stored = stored.filter(F.col("batch_id") < before)
    latest = stored.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return None
    return stored.filter(F.col("batch_id") == latest).select(*cm.STATE_COLUMNS)


def apply_batch(batch: DataFrame, batch_id: int, initial_state: DataFrame, registry: DataFrame,
                work_dir: str) -> None:
    """Apply one micro-batch of raw commands; see the module docstring.

    A retried delivery repeats the whole row, so only applied ids received in
    the batch's own time range are looked at.
    """
    spark = batch.sparkSession
    state = _latest_state(spark, work_dir, batch_id)
    state = initial_state.select(*cm.STATE_COLUMNS) if state is None else state
    first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
    applied = _read(spark, f"{work_dir}/applied_ids", APPLIED_SCHEMA).filter(F.col("batch_id") < batch_id)
    if first is not None:
        applied = applied.filter(F.col("received_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
                                 | F.col("received_at").isNull())
    fresh = batch.join(applied, "command_id", "left_anti")
    validated = _write(cm.validate_commands(fresh, registry), f"{work_dir}/validated", batch_id)
    _write(validated.filter(~F.col("accepted")), f"{work_dir}/quarantine", batch_id)
    _write(validated.select(*APPLIED_SCHEMA.fieldNames()), f"{work_dir}/applied_ids", batch_id)
    replayed = _write(cm.apply_commands(state, validated, registry), f"{work_dir}/replay", batch_id)
    _write(cm.alert_feed(replayed, registry), f"{work_dir}/alerts", batch_id)
    _write(cm.final_state(state, replayed), f"{work_dir}/status", batch_id)


def run_command_stream(spark: SparkSession, stream: DataFrame, initial_state: DataFrame, registry: DataFrame,
                       work_dir: str) -> DataFrame:
    """Apply everything available and return the current status table."""
    query = (stream.writeStream
             .foreachBatch(lambda b, i: apply_batch(b, i, initial_state, registry, work_dir))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return current_status(spark, work_dir)


def current_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """The status table as left by the latest applied batch."""
    latest = _latest_state(spark, work_dir)
    return spark.createDataFrame([], STATE_SCHEMA) if latest is None else latest


def emitted_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All alerts emitted so far, one row per alerting command."""
    return _read(spark, f"{work_dir}/alerts", ALERT_SCHEMA).drop("batch_id")
