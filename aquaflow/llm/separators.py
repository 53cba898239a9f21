"""Token counts of the documents in flat token files that have no index.

A flat file is nothing but token ids of a fixed width, where an end id closes
each document.  Tasks scan blocks of the files for the end id; documents that
reach across blocks are put together from the blocks' last separators, which
a running maximum carries along each file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaflow.llm.shared import file_system
from aquaflow.session import importable_on_workers

BLOCK_IDS = 1 << 20


def token_counts(spark: SparkSession, folder: str, end_id: int, width: int = 2,
                 block_ids: int = BLOCK_IDS) -> DataFrame:
    """Documents of all ``*.bin`` files of ``folder``, found by their end ids.

    ``width`` is the number of bytes of an id (2, 4 or 8, little-endian).
    Returns ``file``, ``ordinal`` (0, 1, ... in the file), ``start`` (ids before
    the document in its file), ``n_tokens`` (with the end id) and ``complete``:
    false for ids behind a file's last end id, which count as a document that
    was cut off.  Two end ids in a row enclose a document with no other id.
    Empty files and folders have no documents; a size that is no multiple of
    ``width`` is an error.
    """
    fs, root = file_system(folder)
    files = [(i.base_name, i.size) for i in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
             if i.base_name.endswith(".bin")]
    if odd := [name for name, size in files if size % width]:
        raise ValueError(f"sizes are no multiples of {width} bytes: {odd[:5]}")
    importable_on_workers(spark)
    schema = "file string, block long, first long, n_ids long, ends array<long>"
    listed = spark.createDataFrame(files or [("", 0)], "file string, size long").where("size > 0")
    step = block_ids * width
    blocks = listed.select("file", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / step))).alias("block"))

    def scan(batches):
        own, top = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with own.open_input_file(f"{top}/{row['file']}") as source:
                    data = source.read_at(min(step, row["size"] - row["block"] * step), row["block"] * step)
                ids, first = np.frombuffer(data, f"<u{width}"), row["block"] * block_ids
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["file"]]), pa.array([row["block"]], pa.int64()), pa.array([first], pa.int64()),
                    pa.array([len(ids)], pa.int64()),
                    pa.array([np.flatnonzero(ids == end_id) + first + 1], pa.list_(pa.int64()))],
                    ["file", "block", "first", "n_ids", "ends"])

    n = max(spark.sparkContext.defaultParallelism, sum(1 + size // step for _, size in files))
    found = blocks.repartition(n, "file", "block").mapInArrow(scan, schema)
    along = Window.partitionBy("file").orderBy("block")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    last = F.col("block") == F.max("block").over(Window.partitionBy("file"))
    total = F.col("first") + F.col("n_ids")
    found = (found
             .withColumn("carried", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(0)))
             .withColumn("passed", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
             .withColumn("open", last & (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("carried")) < total))
             .withColumn("stops", F.when(F.col("open"), F.concat("ends", F.array(total))).otherwise(F.col("ends")))
             .withColumn("starts", F.concat(F.array("carried"), "ends")))
    one = found.select("file", "passed", "starts", "open", F.size("stops").alias("n"), F.posexplode("stops").alias("k", "stop"))
    start = F.col("starts")[F.col("k")]
    return one.select("file", (F.col("passed") + F.col("k")).alias("ordinal"), start.alias("start"),
                      (F.col("stop") - start).alias("n_tokens"),
                      ~(F.col("open") & (F.col("k") == F.col("n") - 1)).alias("complete"))
