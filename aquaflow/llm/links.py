"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaflow.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each round ties the neighbours of every id to their smallest member, first
    the greater ones and then the smaller ones, until all links point to the
    smallest member of their component.  Only counts reach the driver.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = (wide.join(least, "a").select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
                .where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        now = stored(near, "links")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
