"""Running sums over a global or per-group order without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, group: list[str], chunk: Column, order: list[Column],
                value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the group.

    ``chunk`` is an integer that never falls along the order.  Rows are summed
    within each chunk and the chunks' totals are summed in turn, so a group of
    any size spreads over as many tasks as it has chunks.
    """
    df = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*group, "_chunk").orderBy(*order)
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(*group, "_chunk").agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in (*group, "_chunk")]
    inner = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    on = same[0]
    for c in same[1:]:
        on = on & c
    return (df.withColumn("_inner", inner).alias("l").join(totals.alias("r"), on)
            .select("l.*", (F.col("_inner") + F.col("_before")).alias(out)).drop("_inner", "_chunk"))
