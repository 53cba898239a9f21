"""Statistics of any range of days from one small summary per day.

A summary holds sketches that can be merged: of distinct buildings and meters,
and of the sizes of the hourly deviations.  A range reads its days' summaries
and no readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch sizes: counts are off by 0.8 % on average, quantiles by 0.3 % of the rows.
COUNT_BITS, QUANTILE_SIZE = 14, 1024


def daily_summaries(readings: DataFrame, hourly_diff: DataFrame) -> DataFrame:
    """One row per day with readings: sketches of ``houses`` and ``meters``, of the
    absolute hourly ``ratios`` (null without any) and their number ``n_hours``."""
    counts = readings.groupBy(F.to_date("time_5min").alias("day")).agg(
        F.hll_sketch_agg("id_house", COUNT_BITS).alias("houses"), F.hll_sketch_agg("meter_id", COUNT_BITS).alias("meters"))
    ratios = (hourly_diff.filter(F.col("diffr_ratio").isNotNull()).groupBy(F.to_date("time_1hour").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_hours"), F.kll_sketch_agg_double(F.abs("diffr_ratio"), QUANTILE_SIZE).alias("ratios")))
    return counts.join(ratios, "day", "left")


def range_statistics(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Every range of days between ``first`` and ``last`` that has readings, with
    its distinct buildings and meters, its hours and their usual deviations."""
    span = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days
    start = F.lit(first).cast("date")
    # Each day goes to the ranges that it lies in.
    lies = F.unix_date("day") - F.unix_date(start)
    known = summaries.filter(F.col("day").between(start, F.lit(last).cast("date")))
    known = known.withColumn("a", F.explode(F.sequence(F.lit(0), lies))).withColumn("b", F.explode(F.sequence(lies, F.lit(span))))
    merged = known.groupBy("a", "b").agg(
        F.hll_sketch_estimate(F.hll_union_agg("houses")).cast("double").alias("n_houses"),
        F.hll_sketch_estimate(F.hll_union_agg("meters")).cast("double").alias("n_meters"),
        F.coalesce(F.sum("n_hours"), F.lit(0)).alias("n_hours"), F.kll_merge_agg_double("ratios", QUANTILE_SIZE).alias("ratios"))
    some = F.col("n_hours") > 0
    return merged.select(
        F.date_add(start, F.col("a")).alias("from_day"), F.date_add(start, F.col("b")).alias("to_day"), "n_houses", "n_meters", "n_hours",
        *(F.when(some, F.kll_sketch_get_quantile_double("ratios", F.lit(q))).alias(name) for name, q in (("median_ratio", 0.5), ("p95_ratio", 0.95))))
