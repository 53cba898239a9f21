"""From raw meter rows to one reading per building and five-minute interval.

Raw telemetry repeats rows, sends corrections later and arrives out of order.
A meter's *current* row for an interval is the one received last; ties go to
the larger cold, then the larger hot value (nulls lowest), so the choice never
depends on arrival order.  Buildings sum their meters' current rows.

Scale: the building series picks current rows by meter, whose rows arrive almost
in order and sort fast, and sums on (id_house, time_5min).  So a building with very
many meters (one complex holds a tenth of all rows) is spread over its meters and
then over its intervals instead of landing in one task, and the sum is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaflow.functions.exact import as_double, exact_sum

METER_KEY = ["meter_id", "time_5min"]


def latest_first_order() -> list:
    """Ordering that puts a meter interval's current row first."""
    return [F.col("received_at").desc(),
            F.col("water_consumption").desc_nulls_last(),
            F.col("water_hot").desc_nulls_last(),
            F.col("id_house").desc()]


def current_meter_rows(readings: DataFrame, gathered_by: Sequence[str] = METER_KEY) -> DataFrame:
    """One row per (meter_id, time_5min): the meter's current reading.

    Rows are hash-partitioned on the key first and sorted only after the
    shuffle.  Left to itself, Spark would add a per-key limit with a full
    sort before the shuffle, which pays off only when most rows are
    superseded; here only a few percent are repeats or corrections.

    Gathered by ``meter_id`` alone, each meter's history lies together in order,
    for jobs that go on with it.
    """
    w = Window.partitionBy(*METER_KEY).orderBy(*latest_first_order())
    return (readings
            .repartition(*gathered_by)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def building_series(current: DataFrame) -> DataFrame:
    """Sum current meter rows per building and interval.

    Columns: id_house, time_5min, water_consumption, water_hot, n_meters.
    Sums skip nulls and are null when every meter's value is null; they are
    taken exactly, so they do not depend on the order meters arrive in.
    """
    return (current
            .groupBy("id_house", "time_5min")
            .agg(as_double(exact_sum("water_consumption")).alias("water_consumption"),
                 as_double(exact_sum("water_hot")).alias("water_hot"),
                 F.count(F.lit(1)).alias("n_meters")))


def house_series(readings: DataFrame) -> DataFrame:
    """Raw meter rows → one cold and one hot reading per building and interval."""
    cols = ["id_house", "meter_id", "time_5min", "water_consumption", "water_hot", "received_at"]
    return building_series(current_meter_rows(readings.select(*cols), ["meter_id"]))


def house_series_by_time(readings: DataFrame, tasks: int) -> DataFrame:
    """The same as :func:`house_series`, in up to ``tasks`` ranges of time, so that
    it can be stored by day as it lies.

    All rows of an interval lie together, so one shuffle serves both the choice
    of current rows and the sums.  The readings are read twice, first for the ranges.
    """
    cols = ["id_house", "meter_id", "time_5min", "water_consumption", "water_hot", "received_at"]
    # A hash of the key leads the order, so that most rows compare by one number.
    w = Window.partitionBy("_hash", *METER_KEY).orderBy(*latest_first_order())
    return building_series(readings.select(*cols).repartitionByRange(tasks, "time_5min")
                           .withColumn("_hash", F.xxhash64(*METER_KEY))
                           .withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1))


def known_and_final_series(readings: DataFrame, until: Column) -> tuple[DataFrame, DataFrame]:
    """The building series from the rows received up to ``until`` and the one from
    all rows, with one shuffle of the readings.

    Newest first, a meter interval's first row is its current one, and its first
    row received by then was the current one at that time.
    """
    w = Window.partitionBy(*METER_KEY).orderBy(*latest_first_order())
    received = F.col("received_at") <= until
    rows = (readings.repartition(*METER_KEY)
            .withColumn("_known", received & (F.count(F.when(received, 1)).over(w.rowsBetween(Window.unboundedPreceding, 0)) == 1))
            .withColumn("_final", F.row_number().over(w) == 1).filter("_known OR _final"))
    sums = [f(F.when(F.col(mark), F.col(c) if f is exact_sum else 1)).alias(mark + c)
            for mark in ("_known", "_final") for c, f in (("water_consumption", exact_sum), ("water_hot", exact_sum), ("n_meters", F.count))]
    both = rows.groupBy("id_house", "time_5min").agg(*sums)

    def series(mark: str) -> DataFrame:
        return both.filter(F.col(mark + "n_meters") > 0).select(
            "id_house", "time_5min", as_double(F.col(mark + "water_consumption")).alias("water_consumption"),
            as_double(F.col(mark + "water_hot")).alias("water_hot"), F.col(mark + "n_meters").alias("n_meters"))
    return series("_known"), series("_final")


def building_day_series(readings: DataFrame, id_house: int, start, stop) -> DataFrame:
    """The building series of one building over ``[start, stop)``.

    A meter's current row can belong to another building than its older
    versions, so the building filter cannot go below the dedupe.  Instead the
    rows are first narrowed to the meters that have any row for the building
    in the period (a small semi-join input); the current rows of those meters
    are picked and only then filtered by building.  The period filter reaches
    the Parquet scan on both sides.
    """
    period = (F.col("time_5min") >= start) & (F.col("time_5min") < stop)
    in_period = readings.filter(period)
    meters = in_period.filter(F.col("id_house") == F.lit(id_house)).select("meter_id").distinct()
    narrowed = in_period.join(meters, "meter_id", "left_semi")
    return (house_series(narrowed).filter(F.col("id_house") == F.lit(id_house))
            .select("id_house", "time_5min", "water_consumption", "water_hot", "n_meters"))
