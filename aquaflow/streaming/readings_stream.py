"""Streaming ingest of meter telemetry into the clean reading table.

Each micro-batch is merged into the stored clean table with the same
day-scoped merge as a batch load: for every meter interval the row received
last wins, so the table is the same however the stream is cut into batches.
The merge is idempotent, so a batch replayed after a restart (Spark re-runs
the last uncommitted batch) changes nothing; progress lives in the query's
checkpoint folder.  There is no lateness limit: a correction days later
still replaces the earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquaflow.sources import readings as rd
from aquaflow.streaming.sources import is_heartbeat, run_to_end


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start the ingest query; returns the StreamingQuery."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(~is_heartbeat())
        rd.upsert_batch(batch.sparkSession, table_path, rows)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def readings_stream_ingest(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Run the ingest over everything available and return the clean table."""
    run_to_end(start_ingest(stream, table_path, checkpoint))
    return rd.read_clean(spark, table_path).select(*rd.CLEAN_COLUMNS)
