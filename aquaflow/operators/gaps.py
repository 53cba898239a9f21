"""Estimates for missing readings, so that a silent meter doesn't lower its building's sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaflow.functions.timefn import epoch_micros

COMPLETED = ["meter_id", "time_5min", "id_house", "water_consumption", "water_hot", "filled_cold", "filled_hot"]
#: Microseconds of an interval, and intervals of a day.
STEP, A_DAY = 300_000_000, 288
#: Intervals before and after one whose usual values count for it too.
AROUND = 2


def _time(step: Column) -> Column:
    """The start of the interval with this number since 1970."""
    days, rest = F.floor(step / A_DAY).cast("int"), F.pmod(step, F.lit(A_DAY)).cast("int")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), rest * 5)


def completed(current: DataFrame) -> DataFrame:
    """One row per meter and whole five-minute interval from its first to its
    last current row, with estimates for what is missing or null.

    Usual is the median of the meter's readings at that time of day, on working
    days or at weekends, averaged with those of the intervals around; without
    any, the mean over all its times.  A value stays null only if the meter has
    none of that kind.  Rows off the five-minute grid name the building of the
    gap after them but give no values.

    All windows lie within a meter, whose rows only grow with time, so one
    shuffle by meter serves them all.
    """
    at = epoch_micros("time_5min")
    in_time = Window.partitionBy("meter_id").orderBy("time_5min")
    first = F.ceil(at / STEP)
    last = F.coalesce(F.ceil(F.lead(at).over(in_time) / STEP) - 1, F.floor(at / STEP))
    own = F.col("step") * STEP == F.col("at")
    grid = (current.repartition("meter_id")
            .select("meter_id", "id_house", "water_consumption", "water_hot", at.alias("at"), first.alias("first"), last.alias("last"))
            .filter("first <= last").withColumn("step", F.explode(F.sequence("first", "last")))
            .select("meter_id", "id_house", "step", *(F.when(own, F.col(c)).alias(c) for c in ("water_consumption", "water_hot")))
            .withColumn("slot", F.pmod("step", F.lit(A_DAY)))
            # 1970-01-01 was a Thursday.
            .withColumn("weekend", F.pmod(F.floor(F.col("step") / A_DAY) + 3, F.lit(7)) >= 5))

    same_time = Window.partitionBy("meter_id", "weekend", "slot")
    around = Window.partitionBy("meter_id", "weekend").orderBy("slot").rangeBetween(-AROUND, AROUND)
    kinds = {"water_consumption": "filled_cold", "water_hot": "filled_hot"}
    for c in kinds:
        grid = grid.withColumn(f"median_{c}", F.median(c).over(same_time))
    for c in kinds:
        grid = grid.withColumn(f"usual_{c}", F.avg(f"median_{c}").over(around))
    for c in kinds:
        grid = grid.withColumn(f"any_{c}", F.avg(c).over(Window.partitionBy("meter_id").orderBy("step").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)))
    usual = {c: F.coalesce(f"usual_{c}", f"any_{c}") for c in kinds}
    values = [F.coalesce(c, F.when(usual[c] < 0, 0.0).otherwise(usual[c])).alias(c) for c in kinds]
    marks = [F.col(c).isNull().alias(mark) for c, mark in kinds.items()]
    return grid.select("meter_id", _time(F.col("step")).alias("time_5min"), "id_house", *values, *marks)
