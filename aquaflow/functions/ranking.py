"""Consecutive positions 1..n in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-sorted across partitions instead; each partition's
row count gives it an offset (one small row per partition, so the broadcast
is bounded by the partition count), and a row's position is its partition
offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ID_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``df`` with column ``name`` = 1-based place in ``order`` (no gaps).

    ``order`` must be a total order (end it with a unique key) so the result
    is the same on every run.  The sorted rows are checkpointed to the
    cluster's checkpoint folder so counting and numbering see one sort.
    """
    from aquaflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_row_id", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_id"), _ID_BITS)
    sized = (sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")))
    offsets = sized.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = (sorted_df.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0))
                                   + (F.col("_row_id") - F.shiftleft(F.col("_part"), _ID_BITS)) + 1)
                            .cast("int")))
    return numbered.drop("_part", "_offset", "_row_id")
