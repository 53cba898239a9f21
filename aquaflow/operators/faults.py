"""Signs of faulty meters: sudden surges and a slow drift of hot against cold water."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflow.functions.exact import as_double, exact, exact_lit

SIGNS = ["n_surges", "n_days", "drift_per_day", "drifting"]
#: A reading is a surge above this size (m³) and this many times the median of the hour before and after.
SURGE_SIZE, SURGE_TIMES = 0.01, 3
#: Days with less cold water (m³) say nothing about drift; a drift needs this many days and this change of the share.
DAY_SIZE, DRIFT_DAYS, DRIFT_SHARE = 0.05, 7, 0.1


def _median(values: Column) -> Column:
    """The median of a sorted array; of an even number the mean of the middle two."""
    n = F.size(values)
    middle = F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))
    return middle / 2


def fault_signs(current: DataFrame) -> DataFrame:
    """``meter_id`` and SIGNS of every meter in the current meter rows.

    The drift is the median slope over all pairs of a meter's days, so single
    odd days don't tilt it.  Each meter's days are one array, and each reading
    is compared with at most the readings of two hours.  Surges and days come
    from one pass over the rows.
    """
    cold, hot = F.col("_cold"), F.col("_hot")
    rows = current.select("meter_id", "time_5min", F.to_date("time_5min").alias("_day"), exact("water_consumption").alias("_cold"),
                          exact("water_hot").alias("_hot"))
    around = F.expr("collect_list(_cold) OVER (PARTITION BY meter_id ORDER BY time_5min "
                    "RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING)")
    # Unlike array_sort, sort_array compares plain numbers without a function call for each pair.
    rows = rows.withColumn("_around", F.sort_array(around))
    surge = (cold > exact_lit(SURGE_SIZE)) & (cold > SURGE_TIMES * _median(F.col("_around")))
    both = cold.isNotNull() & hot.isNotNull()
    days = rows.groupBy("meter_id", F.unix_date("_day").alias("day")).agg(
        F.count(F.when(surge, 1)).alias("n_surges"), F.sum(F.when(both, cold)).alias("c"), F.sum(F.when(both, hot)).alias("h"))
    share = F.struct("day", (as_double(F.col("c") - F.col("h")) / as_double(F.col("c"))).alias("share"))
    days = days.groupBy("meter_id").agg(F.sum("n_surges").alias("n_surges"),
                                        F.array_sort(F.collect_list(F.when(F.col("c") > exact_lit(DAY_SIZE), share))).alias("days"))
    slopes = F.flatten(F.transform("days", lambda a: F.transform(
        F.filter("days", lambda b: b.day > a.day), lambda b: (b.share - a.share) / (b.day - a.day))))
    span = F.array_max("days").day - F.array_min("days").day
    return (days.select("meter_id", "n_surges", F.size("days").cast("bigint").alias("n_days"), span.alias("_span"),
                        F.when(F.size("days") >= DRIFT_DAYS, _median(F.array_sort(slopes))).alias("drift_per_day"))
            .select("meter_id", "n_surges", "n_days", "drift_per_day",
                    F.coalesce(F.abs("drift_per_day") * F.col("_span") > DRIFT_SHARE, F.lit(False)).alias("drifting")))
