"""Tables and files between the steps of an operator, in the cluster's shared folder.

Every call takes a new folder below ``spark.checkpoint.dir``; a step that is
written and read again is not computed anew when an executor is lost.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflow.session import checkpoint_root, importable_on_workers

#: 64-bit words of :func:`perhaps_among`'s filter.  It has a row a word at most, so it can be broadcast at any size of the data.
FILTER_WORDS = 1 << 18


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a step."""
    importable_on_workers(spark)
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the rows read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def perhaps_among(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` without most of those whose ``columns`` have no equal row in ``keys``.

    A filter of fixed size drops them where they are read, so that a join with
    ``keys`` needn't shuffle them.  No row whose key is there is lost; with very
    many keys the filter lets more of the others through.
    """
    value = F.xxhash64(*columns)
    word = F.pmod(value, F.lit(FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(value, 32), F.lit(64)).cast("int"))
    known = keys.groupBy(word.alias("filter_word")).agg(F.bit_or(bit).alias("filter_bits"))
    return (rows.join(F.broadcast(known), word == F.col("filter_word"))
            .where(F.col("filter_bits").bitwiseAND(bit) != 0).select(*rows.columns))


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class NewFile:
    """A file that appears under its name when it is complete: a task that is
    run again replaces the file as a whole and never leaves half of it."""

    def __init__(self, folder: str, name: str):
        self.fs, root = file_system(folder)
        self.fs.create_dir(root, recursive=True)
        self.path, self.part = f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"

    def __enter__(self):
        self.out = self.fs.open_output_stream(self.part, compression=None)
        return self.out

    def __exit__(self, kind, value, trace):
        self.out.close()
        if kind is None:
            self.fs.move(self.part, self.path)
        else:
            self.fs.delete_file(self.part)
