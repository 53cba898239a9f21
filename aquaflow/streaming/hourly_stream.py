"""Hourly rollup maintained from the telemetry stream.

A row counts only if it arrives (received_at) at most ``grace_hours`` after
its hour has ended; see ``final_rows``.  An hour's intervals all have the same
limit, so they become final together, and the hour is summed and stored once.
Sums are exact (whole units of 1e-9 m³), so the result does not depend on how
the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from aquaflow.functions.timefn import hours, trunc_hour
from aquaflow.operators.differences import hourly_rollup
from aquaflow.operators.series import building_series
from aquaflow.sources.versions import read_parts
from aquaflow.streaming.final_rows import BATCH, release_final, run_batches, write_batch

HOURLY_SCHEMA = T.StructType([T.StructField("id_house", T.LongType()), T.StructField("time_1hour", T.TimestampNTZType()),
                              T.StructField("water_cold", T.DoubleType()), T.StructField("water_hot", T.DoubleType()),
                              T.StructField("n_readings", T.LongType()), BATCH])
HOURLY_COLUMNS = HOURLY_SCHEMA.fieldNames()[:-1]


def hour_limit(grace_hours: int) -> Column:
    """Lateness rule: received at most N hours after the end of its hour."""
    return trunc_hour("time_5min") + hours(1 + grace_hours)


def run_hourly_rollup_stream(spark: SparkSession, stream: DataFrame, sink_path: str, checkpoint: str,
                             grace_hours: int = 2) -> DataFrame:
    """Append final hours to the table below ``sink_path`` until the input is
    consumed; returns it.  A restart resumes from ``checkpoint``."""
    def take(batch: DataFrame, batch_id: int) -> None:
        final = release_final(batch, batch_id, f"{sink_path}/readings", hour_limit(grace_hours))
        write_batch(hourly_rollup(building_series(final)), f"{sink_path}/hours", batch_id)

    run_batches(stream, checkpoint, take)
    return read_parts(spark, f"{sink_path}/hours", "batch_id", HOURLY_SCHEMA).select(*HOURLY_COLUMNS)
