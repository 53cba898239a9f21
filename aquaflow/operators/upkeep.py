"""Table upkeep as DataFrame operations: copy buildings under new keys,
update columns by key, delete by key.

Parquet tables are not updated in place; these functions return the new
table state, which the caller writes (usually only the partitions the change
touches, see ``sources.readings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copied_rows(rows: DataFrame, mapping: DataFrame, key: str = "id_house") -> DataFrame:
    """The rows of each source key under its new key.  ``mapping`` has columns
    ``source`` and ``target`` (one row per copy); it is joined, not looped
    over, so any number of copies works."""
    copies = (rows.join(mapping.select(F.col("source").alias(key), "target"), key, "inner")
              .withColumn(key, F.col("target")).drop("target"))
    return copies.select(*rows.columns)


def clone_rows(rows: DataFrame, mapping: DataFrame, key: str = "id_house") -> DataFrame:
    """The rows and the copies that :func:`copied_rows` makes of them."""
    return rows.unionByName(copied_rows(rows, mapping, key))


def update_columns(table: DataFrame, changes: DataFrame, key: str | list[str]) -> DataFrame:
    """The table with the columns present in ``changes`` replaced, for keys
    present in ``changes``; a null in ``changes`` is written as null.  Other
    rows and columns are unchanged.  ``changes`` holds one row per key."""
    keys = [key] if isinstance(key, str) else list(key)
    changed = [c for c in changes.columns if c not in keys]
    marked = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in changed], F.lit(True).alias("_hit"))
    joined = table.join(marked, keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in changed
                           else F.col(c) for c in table.columns])


def delete_keys(table: DataFrame, keys: DataFrame, key: str | list[str]) -> DataFrame:
    """The table without the rows whose key appears in ``keys``."""
    cols = [key] if isinstance(key, str) else list(key)
    return table.join(keys.select(*cols).distinct(), cols, "left_anti")
